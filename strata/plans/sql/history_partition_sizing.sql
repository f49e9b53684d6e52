WITH at_run AS (
    SELECT ingest_timestamp, FHRSID, count(*) AS n,
           count(DISTINCT row(BusinessName, BusinessType, AddressLine1, AddressLine2, AddressLine3, AddressLine4, PostCode, RatingValue, RatingDate, LocalAuthorityName, SchemeType)) AS contents
    FROM establishment_observations WHERE FHRSID IS NOT NULL GROUP BY ALL),
listed AS (SELECT ingest_timestamp, LocalAuthorityName, FHRSID, count(*) AS n FROM establishment_observations GROUP BY ALL)
SELECT l.ingest_timestamp, l.LocalAuthorityName, sum(l.n)::BIGINT AS rows,
       coalesce(sum(l.n) FILTER (WHERE l.FHRSID IS NULL), 0)::BIGINT AS null_key_rows,
       count(l.FHRSID) AS keys,
       sum(l.n) FILTER (WHERE l.FHRSID IS NOT NULL) / nullif(count(l.FHRSID), 0) AS rows_per_key,
       max(l.n) FILTER (WHERE l.FHRSID IS NOT NULL) AS max_rows_per_key,
       count(*) FILTER (WHERE a.n > 1) AS tie_groups,
       count(*) FILTER (WHERE a.contents > 1) AS conflict_groups
FROM listed l LEFT JOIN at_run a ON a.ingest_timestamp = l.ingest_timestamp AND a.FHRSID = l.FHRSID
GROUP BY l.ingest_timestamp, l.LocalAuthorityName
