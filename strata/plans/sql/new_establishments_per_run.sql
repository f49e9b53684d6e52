WITH s AS (SELECT DISTINCT FHRSID, ingest_timestamp FROM establishment_observations WHERE FHRSID IS NOT NULL),
f AS (SELECT *, min(ingest_timestamp) OVER (PARTITION BY FHRSID) AS first FROM s)
SELECT ingest_timestamp, count(*) AS listed, count(*) FILTER (WHERE ingest_timestamp = first) AS new FROM f GROUP BY ALL
