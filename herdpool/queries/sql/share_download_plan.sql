-- uses: listed_tables, manifest_entries
SELECT t.*,
  CASE WHEN response_id IS NULL THEN 'not_fetched'
    ELSE coalesce(fault, if(n_files > 0, 'ready', 'no_files')) END AS outcome,
  n_files, n_bytes
FROM listed_tables t
LEFT JOIN manifests USING (pull_id, share_name, schema_name, table_name)
LEFT JOIN (
  SELECT response_id, count(*) AS n_files, sum(size)::BIGINT AS n_bytes FROM manifest_entries GROUP BY ALL
) USING (response_id)
QUALIFY row_number() OVER (PARTITION BY pull_id, share_name, schema_name, table_name ORDER BY response_id DESC) = 1
