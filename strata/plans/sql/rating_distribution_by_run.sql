WITH coll AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID, ingest_timestamp ORDER BY BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
stamps AS (SELECT DISTINCT ingest_timestamp AS s FROM establishment_observations),
latest AS (
    SELECT st.s, c.FHRSID, c.RatingValue,
           row_number() OVER (PARTITION BY st.s, c.FHRSID ORDER BY c.ingest_timestamp DESC) AS rn
    FROM stamps st JOIN coll c ON c.ingest_timestamp <= st.s)
SELECT s AS ingest_timestamp, RatingValue, count(*) AS establishments FROM latest WHERE rn = 1 GROUP BY ALL
