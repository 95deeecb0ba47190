-- uses: manifests
SELECT response_id, table_name, position, line ->> '$.file.url' AS url, line ->> '$.file.id' AS id,
  coalesce((line ->> '$.file.size')::BIGINT, 0) AS size
FROM (SELECT *, unnest(lines[3:]) AS line, generate_subscripts(lines[3:], 1) AS position FROM manifests
WHERE fault IS NULL)
WHERE url <> ''
