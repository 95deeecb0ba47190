SELECT study_seq, sheet, animal_id, measured_at, max(g.row_id) AS row_id,
  first(g.ch4 ORDER BY g.row_id DESC) AS ch4, first(g.co2 ORDER BY g.row_id DESC) AS co2,
  count(DISTINCT g.row_id) AS n_entries, count(*) AS n_rows, count(DISTINCT (g.ch4, g.co2)) > 1 AS conflicting
FROM gas_measurements g
WHERE animal_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL
