WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FHRSID ORDER BY ingest_timestamp) AS rn FROM coll) WHERE rn = 1),
r AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY FHRSID ORDER BY ingest_timestamp) AS rn FROM coll
        WHERE RatingValue IS NOT NULL AND RatingValue NOT IN ('AwaitingInspection', 'AwaitingPublication')) WHERE rn = 1)
SELECT f.FHRSID, f.ingest_timestamp AS first_seen, r.ingest_timestamp AS first_rated, r.RatingValue AS rating,
       CAST(floor((epoch(r.ingest_timestamp) - epoch(f.ingest_timestamp)) / 86400) AS INTEGER) AS days
FROM f JOIN r ON f.FHRSID = r.FHRSID AND r.ingest_timestamp > f.ingest_timestamp
WHERE f.RatingValue = 'AwaitingInspection'
