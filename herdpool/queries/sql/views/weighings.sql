SELECT study_seq, animal_id, record_date, arg_max(weight_kg, row_id) AS weight_kg
FROM production_records
WHERE sheet = 'BodyWeight' AND animal_id IS NOT NULL AND record_date IS NOT NULL
  AND weight_kg > 0 AND weight_kg <= 1500
GROUP BY ALL
