WITH d AS (
    SELECT FHRSID, BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, LocalAuthorityName, SchemeType, ingest_timestamp, count(*) AS n FROM establishment_observations GROUP BY ALL),
k AS (SELECT ingest_timestamp, FHRSID, count(*) AS dr FROM d GROUP BY ALL)
SELECT t.ingest_timestamp, t.rows, t.null_key_rows, t.rows - t.distinct_rows AS exact_repeats,
       coalesce(m.multi, 0) AS multi_listed_keys
FROM (SELECT ingest_timestamp, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE FHRSID IS NULL), 0)::BIGINT AS null_key_rows,
             count(*) AS distinct_rows FROM d GROUP BY ALL) t
LEFT JOIN (SELECT ingest_timestamp, count(*) AS multi FROM k WHERE FHRSID IS NOT NULL AND dr >= 2 GROUP BY ALL) m
USING (ingest_timestamp)
