SELECT authority_id, count(*) AS fetches, count(*) FILTER (WHERE last_published IS NULL) AS no_published,
       max((epoch_us(ingest_timestamp) - epoch_us(last_published)) / 3600000000.0)::DOUBLE AS max_lag_hours,
       avg((epoch_us(ingest_timestamp) - epoch_us(last_published)) / 3600000000.0)::DOUBLE AS mean_lag_hours
FROM establishment_files GROUP BY ALL
