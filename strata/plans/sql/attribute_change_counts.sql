WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
marked AS (
    SELECT *, lag(ingest_timestamp) OVER w AS prev_ts, (lag(BusinessName) OVER w IS NOT DISTINCT FROM BusinessName AND lag(BusinessType) OVER w IS NOT DISTINCT FROM BusinessType AND lag(AddressLine1) OVER w IS NOT DISTINCT FROM AddressLine1 AND lag(AddressLine2) OVER w IS NOT DISTINCT FROM AddressLine2 AND lag(AddressLine3) OVER w IS NOT DISTINCT FROM AddressLine3 AND lag(AddressLine4) OVER w IS NOT DISTINCT FROM AddressLine4 AND lag(PostCode) OVER w IS NOT DISTINCT FROM PostCode AND lag(RatingValue) OVER w IS NOT DISTINCT FROM RatingValue AND lag(RatingDate) OVER w IS NOT DISTINCT FROM RatingDate AND lag(LocalAuthorityName) OVER w IS NOT DISTINCT FROM LocalAuthorityName AND lag(SchemeType) OVER w IS NOT DISTINCT FROM SchemeType) AS same
    FROM coll WINDOW w AS (PARTITION BY FHRSID ORDER BY ingest_timestamp)),
hist AS (
    SELECT FHRSID, BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, LocalAuthorityName, SchemeType, ingest_timestamp AS __START_AT,
           lead(ingest_timestamp) OVER (PARTITION BY FHRSID ORDER BY ingest_timestamp) AS __END_AT
    FROM marked WHERE prev_ts IS NULL OR NOT same),
h AS (SELECT *, lag(BusinessName) OVER w AS p_BusinessName, lag(BusinessType) OVER w AS p_BusinessType, lag(AddressLine1) OVER w AS p_AddressLine1, lag(AddressLine2) OVER w AS p_AddressLine2, lag(AddressLine3) OVER w AS p_AddressLine3, lag(AddressLine4) OVER w AS p_AddressLine4, lag(PostCode) OVER w AS p_PostCode, lag(RatingValue) OVER w AS p_RatingValue, lag(RatingDate) OVER w AS p_RatingDate, lag(LocalAuthorityName) OVER w AS p_LocalAuthorityName, lag(SchemeType) OVER w AS p_SchemeType, lag(__START_AT) OVER w AS p
      FROM hist WINDOW w AS (PARTITION BY FHRSID ORDER BY __START_AT))
SELECT 'BusinessName' AS column_name, count(*) FILTER (WHERE BusinessName IS DISTINCT FROM p_BusinessName) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'BusinessType' AS column_name, count(*) FILTER (WHERE BusinessType IS DISTINCT FROM p_BusinessType) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'AddressLine1' AS column_name, count(*) FILTER (WHERE AddressLine1 IS DISTINCT FROM p_AddressLine1) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'AddressLine2' AS column_name, count(*) FILTER (WHERE AddressLine2 IS DISTINCT FROM p_AddressLine2) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'AddressLine3' AS column_name, count(*) FILTER (WHERE AddressLine3 IS DISTINCT FROM p_AddressLine3) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'AddressLine4' AS column_name, count(*) FILTER (WHERE AddressLine4 IS DISTINCT FROM p_AddressLine4) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'PostCode' AS column_name, count(*) FILTER (WHERE PostCode IS DISTINCT FROM p_PostCode) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'RatingValue' AS column_name, count(*) FILTER (WHERE RatingValue IS DISTINCT FROM p_RatingValue) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'RatingDate' AS column_name, count(*) FILTER (WHERE RatingDate IS DISTINCT FROM p_RatingDate) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'LocalAuthorityName' AS column_name, count(*) FILTER (WHERE LocalAuthorityName IS DISTINCT FROM p_LocalAuthorityName) AS changes FROM h WHERE p IS NOT NULL
UNION ALL SELECT 'SchemeType' AS column_name, count(*) FILTER (WHERE SchemeType IS DISTINCT FROM p_SchemeType) AS changes FROM h WHERE p IS NOT NULL
