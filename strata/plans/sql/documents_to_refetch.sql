WITH auth_el AS (SELECT ingest_timestamp, unnest(CAST(json_extract(raw, '$.authorities') AS JSON[])) AS e
    FROM authority_responses WHERE TRUE AND json_valid(raw) AND json_type(json_extract(raw, '$.authorities')) = 'ARRAY'),
auth AS (SELECT ingest_timestamp, CASE WHEN json_type(e, '$.LocalAuthorityId') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.LocalAuthorityId') AS INTEGER) END AS LocalAuthorityId, json_extract_string(e, '$.LocalAuthorityIdCode') AS LocalAuthorityIdCode, json_extract_string(e, '$.Name') AS Name, json_extract_string(e, '$.FriendlyName') AS FriendlyName, json_extract_string(e, '$.Url') AS Url, json_extract_string(e, '$.SchemeUrl') AS SchemeUrl, json_extract_string(e, '$.Email') AS Email, json_extract_string(e, '$.RegionName') AS RegionName, json_extract_string(e, '$.FileName') AS FileName, json_extract_string(e, '$.FileNameWelsh') AS FileNameWelsh, CASE WHEN json_type(e, '$.EstablishmentCount') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.EstablishmentCount') AS INTEGER) END AS EstablishmentCount, json_extract_string(e, '$.CreationDate') AS CreationDate, json_extract_string(e, '$.LastPublishedDate') AS LastPublishedDate, CASE WHEN json_type(e, '$.SchemeType') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract_string(e, '$.SchemeType') AS INTEGER) END AS SchemeType FROM auth_el WHERE json_type(e) = 'OBJECT'),
l AS (SELECT DISTINCT FileName, CASE WHEN regexp_matches(LastPublishedDate, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}$') THEN timezone('UTC', try_strptime(LastPublishedDate, '%Y-%m-%dT%H:%M:%S.%g')) END AS published FROM auth
      WHERE ingest_timestamp = (SELECT max(ingest_timestamp) FROM authority_responses) AND FileName <> ''),
s AS (SELECT l.FileName, l.published, (SELECT max(f.last_published) FROM establishment_files f WHERE (f.file_url = l.FileName OR starts_with(f.file_url, l.FileName || '?'))) AS stored FROM l)
SELECT DISTINCT FileName AS file_url, published, stored FROM s
WHERE published IS NULL OR stored IS NULL OR published > stored
