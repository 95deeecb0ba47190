WITH records AS (
  SELECT 'animals' AS table_name, study_seq, to_json(t) AS record FROM animals t
  UNION ALL SELECT 'trial_periods', study_seq, to_json(t) FROM trial_periods t
  UNION ALL SELECT 'diet_entries', study_seq, to_json(t) FROM diet_entries t
  UNION ALL SELECT 'intake_records', study_seq, to_json(t) FROM intake_records t
  UNION ALL SELECT 'production_records', study_seq, to_json(t) FROM production_records t
  UNION ALL SELECT 'gas_measurements', study_seq, to_json(t) FROM gas_measurements t
), cells AS (
  SELECT table_name, study_seq, column_name, record ->> column_name AS cell
  FROM (SELECT *, unnest(json_keys(record)[3:-6]) AS column_name FROM records)
)
SELECT table_name, study_seq, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_null,
  count(*) FILTER (trim(cell, ' ') = '') AS n_blank, count(DISTINCT if(cell = '-0.0', '0.0', cell)) AS n_distinct
FROM cells
GROUP BY ALL
