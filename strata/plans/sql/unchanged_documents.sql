WITH s AS (SELECT DISTINCT file_url, ingest_timestamp FROM establishment_files),
p AS (SELECT *, lag(ingest_timestamp) OVER (PARTITION BY file_url ORDER BY ingest_timestamp) AS previous FROM s)
SELECT file_url, ingest_timestamp, previous,
       previous IS NOT NULL AND NOT EXISTS (
           SELECT 1 FROM establishment_files a WHERE a.file_url = p.file_url AND a.ingest_timestamp = p.ingest_timestamp
           AND NOT EXISTS (SELECT 1 FROM establishment_files b WHERE b.file_url = p.file_url
                           AND b.ingest_timestamp = p.previous AND b.raw = a.raw)) AS unchanged
FROM p
