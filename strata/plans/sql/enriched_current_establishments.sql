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
rt_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.ratings') AS JSON[])) AS e
    FROM lookup_responses WHERE endpoint = 'ratings' AND json_valid(raw) AND json_type(json_extract(raw, '$.ratings')) = 'ARRAY'),
rt_all AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.ratingId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.ratingId') AS INTEGER) END AS ratingId, json_extract_string(e, '$.ratingName') AS ratingName, json_extract_string(e, '$.ratingKey') AS ratingKey, json_extract_string(e, '$.ratingKeyName') AS ratingKeyName, CASE WHEN json_type(e, '$.schemeTypeId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.schemeTypeId') AS INTEGER) END AS schemeTypeId FROM rt_el WHERE json_type(e) = 'OBJECT'),
rt AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY ratingId ORDER BY ingest_timestamp DESC, ratingName DESC NULLS LAST, ratingKey DESC NULLS LAST, ratingKeyName DESC NULLS LAST, schemeTypeId DESC NULLS LAST) AS rn
           FROM rt_all WHERE ratingId IS NOT NULL) WHERE rn = 1),
st_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.schemeTypes') AS JSON[])) AS e
    FROM lookup_responses WHERE endpoint = 'scheme_types' AND json_valid(raw) AND json_type(json_extract(raw, '$.schemeTypes')) = 'ARRAY'),
st_all AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.schemeTypeid') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.schemeTypeid') AS INTEGER) END AS schemeTypeid, json_extract_string(e, '$.schemeTypeName') AS schemeTypeName, json_extract_string(e, '$.schemeTypeKey') AS schemeTypeKey FROM st_el WHERE json_type(e) = 'OBJECT'),
st AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY schemeTypeid ORDER BY ingest_timestamp DESC, schemeTypeName DESC NULLS LAST, schemeTypeKey DESC NULLS LAST) AS rn
           FROM st_all WHERE schemeTypeid IS NOT NULL) WHERE rn = 1)
SELECT c.FHRSID, c.BusinessName, c.BusinessType,
       (SELECT min(BusinessTypeId) FROM bt WHERE bt.BusinessTypeName = c.BusinessType) AS BusinessTypeId,
       c.RatingValue,
       (SELECT arg_min(ratingKey, ratingId) FROM rt WHERE rt.ratingName = c.RatingValue) AS ratingKey,
       c.SchemeType,
       (SELECT arg_min(schemeTypeName, schemeTypeid) FROM st WHERE st.schemeTypeKey = c.SchemeType) AS schemeTypeName,
       c.LocalAuthorityName
FROM cur c
