WITH counts AS (
  SELECT 'animals' AS name, to_json(t) AS filled FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM animals) t
  UNION ALL
  SELECT 'trial_periods' AS name, to_json(t) AS filled
  FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM trial_periods) t
  UNION ALL
  SELECT 'diet_entries' AS name, to_json(t) AS filled
  FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM diet_entries) t
  UNION ALL
  SELECT 'intake_records' AS name, to_json(t) AS filled
  FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM intake_records) t
  UNION ALL
  SELECT 'production_records' AS name, to_json(t) AS filled
  FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM production_records) t
  UNION ALL
  SELECT 'gas_measurements' AS name, to_json(t) AS filled
  FROM (SELECT count(nullif(COLUMNS(*)::TEXT, '')) FROM gas_measurements) t
), exported AS (
  -- The last five columns are the lineage.
  SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS column_no
  FROM (SELECT *, json_keys(filled)[:-6] AS names FROM counts)
)
SELECT 'pool__main__' || name AS stem, unnest(['xlsx', 'html']) AS file_format, column_no, column_name,
  (filled ->> 'row_id')::BIGINT AS n_rows, (filled ->> column_name)::BIGINT AS n_filled
FROM exported
