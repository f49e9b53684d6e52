WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID ORDER BY ingest_timestamp DESC, BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
bt_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.businessTypes') AS JSON[])) AS e
    FROM lookup_responses WHERE endpoint = 'business_types' AND json_valid(raw) AND json_type(json_extract(raw, '$.businessTypes')) = 'ARRAY'),
bt_all AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.BusinessTypeId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.BusinessTypeId') AS INTEGER) END AS BusinessTypeId, json_extract_string(e, '$.BusinessTypeName') AS BusinessTypeName FROM bt_el WHERE json_type(e) = 'OBJECT'),
bt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY BusinessTypeId ORDER BY ingest_timestamp DESC, BusinessTypeName DESC NULLS LAST) AS rn
           FROM bt_all WHERE BusinessTypeId IS NOT NULL) WHERE rn = 1),
names AS (SELECT DISTINCT BusinessTypeName AS n FROM bt WHERE BusinessTypeName IS NOT NULL),
used AS (SELECT BusinessType, count(*) AS establishments FROM cur WHERE BusinessType IS NOT NULL GROUP BY ALL)
SELECT u.BusinessType, u.establishments,
       (SELECT min(n) FROM names WHERE lower(regexp_replace(n, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = lower(regexp_replace(u.BusinessType, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))) AS near_match
FROM used u WHERE u.BusinessType NOT IN (SELECT n FROM names)
