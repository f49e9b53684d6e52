WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
m AS (SELECT FHRSID, ingest_timestamp, RatingValue,
             lag(ingest_timestamp) OVER w AS p, lag(RatingValue) OVER w AS pv
      FROM coll WINDOW w AS (PARTITION BY FHRSID ORDER BY ingest_timestamp)),
kept AS (SELECT FHRSID, ingest_timestamp, RatingValue FROM m WHERE p IS NULL OR RatingValue IS DISTINCT FROM pv),
t AS (SELECT *, lag(RatingValue, 2) OVER w AS rating, lag(RatingValue, 1) OVER w AS interim,
             lag(ingest_timestamp, 2) OVER w AS p2
      FROM kept WINDOW w AS (PARTITION BY FHRSID ORDER BY ingest_timestamp))
SELECT FHRSID, ingest_timestamp AS reverted_at, rating, interim FROM t
WHERE p2 IS NOT NULL AND rating IS NOT DISTINCT FROM RatingValue
