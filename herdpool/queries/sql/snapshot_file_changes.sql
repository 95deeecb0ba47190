-- uses: manifest_entries
WITH pairs AS (
  SELECT response_id, lag(response_id) OVER (
    PARTITION BY recipient_id, share_name, schema_name, table_name ORDER BY response_id
  ) AS previous_response_id
  FROM manifests WHERE fault IS NULL
), files AS (
  SELECT response_id, id, arg_min(size, position) AS size FROM manifest_entries WHERE id IS NOT NULL GROUP BY ALL
)
SELECT p.response_id, previous_response_id, count(n.id) - count(o.id) AS n_added,
  (SELECT count(*) FROM files WHERE files.response_id = previous_response_id) - count(o.id) AS n_removed,
  count(o.id) AS n_kept, coalesce(sum(n.size) FILTER (o.id IS NULL), 0)::BIGINT AS bytes_added
FROM pairs p
LEFT JOIN files n ON n.response_id = p.response_id
LEFT JOIN files o ON o.response_id = previous_response_id AND o.id = n.id
GROUP BY p.response_id, previous_response_id
