SELECT pull_id, response_id, request_kind, position,
  item ->> 'share' AS share_name, item ->> 'schema' AS schema_name, item ->> 'name' AS name
FROM (
  SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS position
  FROM (SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.items[*]') AS items FROM share_responses)
)
