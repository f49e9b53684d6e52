SELECT ingest_timestamp, LocalAuthorityName, count(*) AS rows, count(DISTINCT FHRSID) AS establishments
FROM establishment_observations GROUP BY ALL
