WITH rt_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.ratings') AS JSON[])) AS e
    FROM lookup_responses WHERE endpoint = 'ratings' AND json_valid(raw) AND json_type(json_extract(raw, '$.ratings')) = 'ARRAY'),
names AS (SELECT DISTINCT json_extract_string(e, '$.ratingName') AS n FROM rt_el WHERE json_type(e) = 'OBJECT' AND json_extract_string(e, '$.ratingName') IS NOT NULL)
SELECT *, CASE WHEN RatingValue IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM establishment_observations WHERE RatingValue IS NULL OR RatingValue NOT IN (SELECT n FROM names)
