WITH declared AS (
  SELECT *, list_filter(
    [(CASE WHEN json_valid(line) THEN line END) ->> '$.metaData.schemaString' FOR line IN string_split(body, chr(10))],
    lambda found: found IS NOT NULL
  )[1] AS text
  FROM share_responses WHERE request_kind = 'query'
), downloads AS (
  SELECT response_id, json_extract(fields, '$[*]') AS fields,
    lag(response_id) OVER (PARTITION BY recipient_id, share_name, schema_name, table_name ORDER BY response_id)
      AS previous_id
  FROM (SELECT *, json_extract(CASE WHEN json_valid(text) THEN text END, '$.fields') AS fields FROM declared)
  WHERE json_type(fields) = 'ARRAY'
), typed AS (
  SELECT response_id AS id, field ->> 'name' AS column_name, first(field ->> 'type' ORDER BY position) AS type
  FROM (SELECT response_id, unnest(fields) AS field, generate_subscripts(fields, 1) AS position FROM downloads)
  WHERE column_name IS NOT NULL
  GROUP BY ALL
)
SELECT response_id, column_name, previous_id AS previous_response_id,
  CASE WHEN o.id IS NULL THEN 'added' WHEN n.id IS NULL THEN 'removed' ELSE 'retyped' END AS change_kind,
  o.type AS old_type, n.type AS new_type
FROM (FROM downloads JOIN typed ON id = previous_id) o
FULL JOIN (FROM downloads JOIN typed ON id = response_id) n USING (response_id, previous_id, column_name)
WHERE previous_id IS NOT NULL AND (o.id IS NULL OR n.id IS NULL OR o.type IS DISTINCT FROM n.type)
