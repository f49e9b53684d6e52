WITH auth_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.authorities') AS JSON[])) AS e
    FROM authority_responses WHERE TRUE AND json_valid(raw) AND json_type(json_extract(raw, '$.authorities')) = 'ARRAY'),
auth AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.LocalAuthorityId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.LocalAuthorityId') AS INTEGER) END AS LocalAuthorityId, json_extract_string(e, '$.LocalAuthorityIdCode') AS LocalAuthorityIdCode, json_extract_string(e, '$.Name') AS Name, json_extract_string(e, '$.FriendlyName') AS FriendlyName, json_extract_string(e, '$.Url') AS Url, json_extract_string(e, '$.SchemeUrl') AS SchemeUrl, json_extract_string(e, '$.Email') AS Email, json_extract_string(e, '$.RegionName') AS RegionName, json_extract_string(e, '$.FileName') AS FileName, json_extract_string(e, '$.FileNameWelsh') AS FileNameWelsh, CASE WHEN json_type(e, '$.EstablishmentCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.EstablishmentCount') AS INTEGER) END AS EstablishmentCount, json_extract_string(e, '$.CreationDate') AS CreationDate, json_extract_string(e, '$.LastPublishedDate') AS LastPublishedDate, CASE WHEN json_type(e, '$.SchemeType') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.SchemeType') AS INTEGER) END AS SchemeType FROM auth_el WHERE json_type(e) = 'OBJECT'),
names AS (SELECT DISTINCT Name FROM auth WHERE Name IS NOT NULL),
used AS (SELECT LocalAuthorityName, count(*) AS rows FROM establishment_observations
         WHERE LocalAuthorityName IS NOT NULL GROUP BY ALL)
SELECT u.LocalAuthorityName, u.rows,
       (SELECT min(n.Name) FROM names n WHERE lower(regexp_replace(n.Name, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g')) = lower(regexp_replace(u.LocalAuthorityName, '^[\s\p{Z}\x{85}\x{0B}]+|[\s\p{Z}\x{85}\x{0B}]+$', '', 'g'))) AS suggestion
FROM used u WHERE u.LocalAuthorityName NOT IN (SELECT Name FROM names)
