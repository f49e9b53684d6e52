WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID ORDER BY ingest_timestamp DESC, BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1)
SELECT LocalAuthorityName, count(*) AS establishments FROM cur GROUP BY ALL
