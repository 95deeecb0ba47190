WITH pooled AS (
  SELECT 'animals' AS table_name, * FROM animals
  UNION ALL BY NAME SELECT 'trial_periods' AS table_name, * FROM trial_periods
  UNION ALL BY NAME SELECT 'diet_entries' AS table_name, * FROM diet_entries
  UNION ALL BY NAME SELECT 'intake_records' AS table_name, * FROM intake_records
  UNION ALL BY NAME SELECT 'production_records' AS table_name, * FROM production_records
  UNION ALL BY NAME SELECT 'gas_measurements' AS table_name, * FROM gas_measurements
), loads AS (
  SELECT table_name, study_seq, sequence, workbook_file, ingest_run_id,
    count(DISTINCT row_id) AS n_rows, count(*) - count(DISTINCT row_id) AS n_repeats,
    regexp_extract(workbook_file, '^([0-9]{1,18})_(.+)_([0-9]{1,9})(?:\.xlsx)?$', ['seq', 'lab', 'own']) AS parts
  FROM pooled GROUP BY ALL
)
SELECT loads.* EXCLUDE (parts),
  CASE WHEN sequence <> study_seq OR try_cast(parts.seq AS BIGINT) <> study_seq THEN 'other_study'
    WHEN lab IS NULL THEN 'not_on_roster'
    WHEN parts.lab = lab AND try_cast(parts.own AS INT) = study_no THEN 'ok' ELSE 'name_mismatch' END AS finding
FROM loads LEFT JOIN studies USING (study_seq)
