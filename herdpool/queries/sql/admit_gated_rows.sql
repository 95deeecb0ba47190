-- uses: passing, pooled_rows
SELECT table_name, study_seq,
  count(*) FILTER (study_seq IN (FROM passing)) AS n_admitted, count(*) - n_admitted AS n_held
FROM pooled_rows
GROUP BY table_name, study_seq
