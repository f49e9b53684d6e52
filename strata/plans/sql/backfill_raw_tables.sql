WITH responses AS (
    SELECT 'establishments' AS entity, ingest_timestamp FROM establishment_files
    UNION ALL SELECT 'authorities', ingest_timestamp FROM authority_responses
    UNION ALL SELECT endpoint, ingest_timestamp FROM lookup_responses
)
SELECT entity, count(r.entity) AS responses, count(DISTINCT ingest_timestamp) AS runs, min(ingest_timestamp) AS first_run, max(ingest_timestamp) AS last_run
FROM (VALUES ('establishments'), ('countries'), ('regions'), ('authorities'), ('business_types'), ('ratings'), ('rating_operators'), ('sort_options'), ('scheme_types')) AS t(entity)
LEFT JOIN responses r USING (entity)
GROUP BY entity
