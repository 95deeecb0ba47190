-- uses: pooled_rows
SELECT study_seq, animal_id, if(bool_or(table_name = 'animals'), 'unmeasured', 'unlisted') AS finding,
  count(DISTINCT row_id) FILTER (table_name = 'intake_records') AS n_intake,
  count(DISTINCT row_id) FILTER (table_name = 'production_records') AS n_production,
  count(DISTINCT row_id) FILTER (table_name = 'gas_measurements') AS n_gas
FROM pooled_rows
WHERE animal_id IS NOT NULL
GROUP BY ALL
HAVING count(DISTINCT table_name = 'animals') = 1
