WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
k AS (SELECT FHRSID,
             max(ingest_timestamp) AS latest,
             max(ingest_timestamp) FILTER (WHERE RatingValue IS DISTINCT FROM 'AwaitingInspection') AS last_other
      FROM coll GROUP BY ALL),
w AS (SELECT c.FHRSID, c.LocalAuthorityName,
             (SELECT min(x.ingest_timestamp) FROM coll x
              WHERE x.FHRSID = c.FHRSID AND (k.last_other IS NULL OR x.ingest_timestamp > k.last_other)) AS since
      FROM coll c JOIN k ON c.FHRSID = k.FHRSID AND c.ingest_timestamp = k.latest
      WHERE c.RatingValue = 'AwaitingInspection')
SELECT LocalAuthorityName, count(*) AS waiting, min(since) AS oldest_since FROM w GROUP BY ALL
