-- uses: listing_items
SELECT pull_id, (row_number() OVER (PARTITION BY pull_id ORDER BY response_id, position))::INT AS list_no,
  response_id, share_name, schema_name, name AS table_name
FROM listing_items
WHERE request_kind = 'all-tables'
