-- uses: passing, current_rows
SELECT study_seq, row_no, revision, animal_id, record_date, nutrient, method_name, digestibility_pct,
  'g1' AS gate_run_id, 'i1' AS ingest_run_id
FROM current_rows JOIN passing USING (study_seq)
WHERE sheet = 'Digestibility'
