WITH d AS (SELECT DISTINCT FHRSID, BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, LocalAuthorityName, SchemeType, ingest_timestamp FROM establishment_observations WHERE FHRSID IS NOT NULL)
SELECT FHRSID, ingest_timestamp, count(*) AS distinct_rows,
       count(DISTINCT coalesce(LocalAuthorityName, chr(0) || 'null')) AS authorities,
       count(DISTINCT (BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, SchemeType)) > 1 AS conflicting
FROM d GROUP BY ALL HAVING count(*) >= 2
