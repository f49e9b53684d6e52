WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
stamps AS (
    SELECT ingest_timestamp, row_number() OVER (ORDER BY ingest_timestamp) AS run_index,
           lag(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS prev_run,
           lead(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS next_run,
           count(*) OVER () - row_number() OVER (ORDER BY ingest_timestamp) AS runs_after
    FROM (SELECT DISTINCT ingest_timestamp FROM establishment_observations)),
cur_side AS (
    SELECT s.ingest_timestamp, s.prev_run AS previous,
           count(*) FILTER (WHERE b.FHRSID IS NULL) AS added,
           count(*) FILTER (WHERE b.FHRSID IS NOT NULL AND NOT (a.BusinessName IS NOT DISTINCT FROM b.BusinessName AND a.BusinessType IS NOT DISTINCT FROM b.BusinessType AND a.AddressLine1 IS NOT DISTINCT FROM b.AddressLine1 AND a.AddressLine2 IS NOT DISTINCT FROM b.AddressLine2 AND a.AddressLine3 IS NOT DISTINCT FROM b.AddressLine3 AND a.AddressLine4 IS NOT DISTINCT FROM b.AddressLine4 AND a.PostCode IS NOT DISTINCT FROM b.PostCode AND a.RatingValue IS NOT DISTINCT FROM b.RatingValue AND a.RatingDate IS NOT DISTINCT FROM b.RatingDate AND a.LocalAuthorityName IS NOT DISTINCT FROM b.LocalAuthorityName AND a.SchemeType IS NOT DISTINCT FROM b.SchemeType)) AS changed,
           count(*) FILTER (WHERE b.FHRSID IS NOT NULL AND (a.BusinessName IS NOT DISTINCT FROM b.BusinessName AND a.BusinessType IS NOT DISTINCT FROM b.BusinessType AND a.AddressLine1 IS NOT DISTINCT FROM b.AddressLine1 AND a.AddressLine2 IS NOT DISTINCT FROM b.AddressLine2 AND a.AddressLine3 IS NOT DISTINCT FROM b.AddressLine3 AND a.AddressLine4 IS NOT DISTINCT FROM b.AddressLine4 AND a.PostCode IS NOT DISTINCT FROM b.PostCode AND a.RatingValue IS NOT DISTINCT FROM b.RatingValue AND a.RatingDate IS NOT DISTINCT FROM b.RatingDate AND a.LocalAuthorityName IS NOT DISTINCT FROM b.LocalAuthorityName AND a.SchemeType IS NOT DISTINCT FROM b.SchemeType)) AS unchanged
    FROM stamps s JOIN coll a ON a.ingest_timestamp = s.ingest_timestamp
    LEFT JOIN coll b ON b.FHRSID = a.FHRSID AND b.ingest_timestamp = s.prev_run
    WHERE s.prev_run IS NOT NULL GROUP BY ALL),
removed AS (
    SELECT s.ingest_timestamp, count(*) AS removed
    FROM stamps s JOIN coll b ON b.ingest_timestamp = s.prev_run
    WHERE NOT EXISTS (SELECT 1 FROM coll a WHERE a.FHRSID = b.FHRSID AND a.ingest_timestamp = s.ingest_timestamp)
    GROUP BY ALL)
SELECT s.ingest_timestamp, s.prev_run AS previous, coalesce(c.added, 0) AS added, coalesce(r.removed, 0) AS removed,
       coalesce(c.changed, 0) AS changed, coalesce(c.unchanged, 0) AS unchanged
FROM stamps s LEFT JOIN cur_side c USING (ingest_timestamp) LEFT JOIN removed r USING (ingest_timestamp)
WHERE s.prev_run IS NOT NULL
