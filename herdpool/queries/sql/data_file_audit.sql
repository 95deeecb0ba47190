-- uses: current_rows
SELECT study_seq, file_name, count(row_no) AS n_listed, count(DISTINCT row_id) AS n_measurements,
  CASE WHEN n_listed = 0 THEN 'unlisted' WHEN n_measurements = 0 THEN 'unused' ELSE 'matched' END AS finding
FROM (
  SELECT study_seq, file_name, row_no FROM current_rows WHERE sheet = 'GreenFeedDataFileReference'
  UNION ALL BY NAME
  SELECT study_seq, trim(source_file, ' ') AS file_name, row_id FROM gas_measurements
)
WHERE file_name <> ''
GROUP BY study_seq, file_name
