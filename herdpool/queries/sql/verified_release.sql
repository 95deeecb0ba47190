-- uses: passing, pooled_rows
SELECT table_name, study_seq, count(DISTINCT row_id) AS n_rows, min(row_id) AS min_row_id, max(row_id) AS max_row_id
FROM pooled_rows JOIN passing USING (study_seq)
WHERE study_seq NOT IN (
  SELECT study_seq FROM gas_measurements LEFT JOIN animals a USING (study_seq, animal_id)
  WHERE a.row_id IS NULL OR measured_at IS NULL OR ch4 IS NULL OR ch4 <= 0 OR ch4 > 1500
)
GROUP BY ALL
