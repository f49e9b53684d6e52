SELECT ingest_timestamp,
       count(DISTINCT regexp_replace(upper(PostCode), '[\s\p{Z}\x{85}\x{0B}]+', '', 'g'))::DOUBLE AS estimate
FROM establishment_observations GROUP BY ALL
