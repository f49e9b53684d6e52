WITH cur AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY FHRSID ORDER BY ingest_timestamp DESC, BusinessName DESC NULLS LAST, BusinessType DESC NULLS LAST, AddressLine1 DESC NULLS LAST, AddressLine2 DESC NULLS LAST, AddressLine3 DESC NULLS LAST, AddressLine4 DESC NULLS LAST, PostCode DESC NULLS LAST, RatingValue DESC NULLS LAST, RatingDate DESC NULLS LAST, LocalAuthorityName DESC NULLS LAST, SchemeType DESC NULLS LAST) AS rn
        FROM establishment_observations WHERE FHRSID IS NOT NULL)
    WHERE rn = 1),
r AS (SELECT LocalAuthorityName, RatingDate,
             row_number() OVER (PARTITION BY LocalAuthorityName ORDER BY RatingDate) AS pos,
             count(*) OVER (PARTITION BY LocalAuthorityName) AS n
      FROM cur WHERE RatingDate IS NOT NULL)
SELECT LocalAuthorityName, any_value(n) AS n,
       min(RatingDate) FILTER (WHERE pos = ceil(0.25 * n)) AS q1,
       min(RatingDate) FILTER (WHERE pos = ceil(0.5 * n)) AS median,
       min(RatingDate) FILTER (WHERE pos = ceil(0.75 * n)) AS q3
FROM r GROUP BY ALL
