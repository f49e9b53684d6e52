SELECT LocalAuthorityName, count(DISTINCT FHRSID)::DOUBLE AS estimate
FROM establishment_observations GROUP BY ALL
