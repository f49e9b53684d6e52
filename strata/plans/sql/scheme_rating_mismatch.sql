SELECT FHRSID, ingest_timestamp, LocalAuthorityName, SchemeType, RatingValue
FROM establishment_observations
WHERE (SchemeType = 'SCORED' AND RatingValue IN ('Pass', 'Improvement Required'))
   OR (SchemeType = 'PASSFAIL' AND RatingValue IN ('0', '1', '2', '3', '4', '5'))
