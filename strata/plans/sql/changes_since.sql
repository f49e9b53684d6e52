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
h AS (SELECT *, lag(__START_AT) OVER (PARTITION BY FHRSID ORDER BY __START_AT) AS p FROM hist)
SELECT FHRSID, BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, LocalAuthorityName, SchemeType, __START_AT, CASE WHEN p IS NULL THEN 'new' ELSE 'changed' END AS change
FROM h WHERE __START_AT > TIMESTAMPTZ '2025-02-17 00:00:00+00'
