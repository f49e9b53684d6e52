WITH stamps AS (
    SELECT ingest_timestamp, row_number() OVER (ORDER BY ingest_timestamp) AS run_index,
           lag(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS prev_run,
           lead(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS next_run,
           count(*) OVER () - row_number() OVER (ORDER BY ingest_timestamp) AS runs_after
    FROM (SELECT DISTINCT ingest_timestamp FROM establishment_observations)),
k AS (SELECT FHRSID, min(ingest_timestamp) AS first_seen, max(ingest_timestamp) AS last_seen,
             count(DISTINCT ingest_timestamp) AS runs_seen
      FROM establishment_observations WHERE FHRSID IS NOT NULL GROUP BY ALL)
SELECT k.FHRSID, k.first_seen, k.last_seen, k.runs_seen, (b.run_index - a.run_index + 1 - k.runs_seen) AS runs_missed
FROM k JOIN stamps a ON a.ingest_timestamp = k.first_seen JOIN stamps b ON b.ingest_timestamp = k.last_seen
