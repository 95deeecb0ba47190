-- uses: manifest_entries
SELECT response_id, (row_number() OVER (PARTITION BY response_id ORDER BY position))::INT AS file_no, table_name, url
FROM manifest_entries
