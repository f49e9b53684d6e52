WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID ORDER BY ingest_timestamp DESC, BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
auth_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.authorities') AS JSON[])) AS e
    FROM authority_responses WHERE TRUE AND json_valid(raw) AND json_type(json_extract(raw, '$.authorities')) = 'ARRAY'),
auth AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.LocalAuthorityId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.LocalAuthorityId') AS INTEGER) END AS LocalAuthorityId, json_extract_string(e, '$.LocalAuthorityIdCode') AS LocalAuthorityIdCode, json_extract_string(e, '$.Name') AS Name, json_extract_string(e, '$.FriendlyName') AS FriendlyName, json_extract_string(e, '$.Url') AS Url, json_extract_string(e, '$.SchemeUrl') AS SchemeUrl, json_extract_string(e, '$.Email') AS Email, json_extract_string(e, '$.RegionName') AS RegionName, json_extract_string(e, '$.FileName') AS FileName, json_extract_string(e, '$.FileNameWelsh') AS FileNameWelsh, CASE WHEN json_type(e, '$.EstablishmentCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.EstablishmentCount') AS INTEGER) END AS EstablishmentCount, json_extract_string(e, '$.CreationDate') AS CreationDate, json_extract_string(e, '$.LastPublishedDate') AS LastPublishedDate, CASE WHEN json_type(e, '$.SchemeType') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.SchemeType') AS INTEGER) END AS SchemeType FROM auth_el WHERE json_type(e) = 'OBJECT'),
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY LocalAuthorityId ORDER BY ingest_timestamp DESC, LocalAuthorityIdCode DESC NULLS LAST, Name DESC NULLS LAST, FriendlyName DESC NULLS LAST, Url DESC NULLS LAST, SchemeUrl DESC NULLS LAST, Email DESC NULLS LAST, RegionName DESC NULLS LAST, FileName DESC NULLS LAST, FileNameWelsh DESC NULLS LAST, EstablishmentCount DESC NULLS LAST, CreationDate DESC NULLS LAST, LastPublishedDate DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
           FROM auth WHERE LocalAuthorityId IS NOT NULL) WHERE rn = 1),
byname AS (SELECT Name, arg_max(RegionName, LocalAuthorityId) AS RegionName FROM latest WHERE Name IS NOT NULL GROUP BY Name)
SELECT b.RegionName, c.RatingValue, count(*) AS establishments
FROM cur c LEFT JOIN byname b ON b.Name = c.LocalAuthorityName GROUP BY ALL
