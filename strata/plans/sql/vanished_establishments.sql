WITH stamps AS (
    SELECT ingest_timestamp, row_number() OVER (ORDER BY ingest_timestamp) AS run_index,
           lag(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS prev_run,
           lead(ingest_timestamp) OVER (ORDER BY ingest_timestamp) AS next_run,
           count(*) OVER () - row_number() OVER (ORDER BY ingest_timestamp) AS runs_after
    FROM (SELECT DISTINCT ingest_timestamp FROM establishment_observations)),
last AS (SELECT FHRSID, max(ingest_timestamp) AS last_seen FROM establishment_observations
         WHERE FHRSID IS NOT NULL GROUP BY ALL)
SELECT l.FHRSID,
       (SELECT max(o.LocalAuthorityName) FROM establishment_observations o
        WHERE o.FHRSID = l.FHRSID AND o.ingest_timestamp = l.last_seen) AS LocalAuthorityName,
       l.last_seen, s.runs_after AS missed_runs
FROM last l JOIN stamps s ON s.ingest_timestamp = l.last_seen WHERE s.runs_after > 0
