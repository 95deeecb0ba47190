-- uses: template_cells, latest_revisions
SELECT study_seq, revision, sheet, row_no,
  max(valid) FILTER (column_name = 'animalid')::BIGINT AS animal_id,
  max(valid) FILTER (column_name = 'date')::DATE AS record_date,
  max(valid) FILTER (column_name = 'weightkg')::DOUBLE AS weight_kg,
  max(valid) FILTER (column_name = 'nutrient') AS nutrient,
  max(valid) FILTER (column_name = 'method') AS method_name,
  max(valid) FILTER (column_name = 'percent')::DOUBLE AS digestibility_pct,
  max(valid) FILTER (column_name = 'deviceid') AS device_id,
  max(valid) FILTER (column_name = 'parameter') AS parameter,
  max(valid) FILTER (column_name = 'setting') AS setting,
  max(valid) FILTER (column_name = 'filename') AS file_name
FROM template_cells JOIN latest_revisions USING (study_seq, revision)
GROUP BY ALL
