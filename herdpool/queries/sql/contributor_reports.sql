-- uses: passing
WITH gas AS (
  SELECT DISTINCT * FROM gas_measurements
), numbers(study_seq, rule_name, row_id, sheet, animal_id, x, top) AS (
  SELECT study_seq, 'ch4_range', row_id, sheet, animal_id, ch4, 1500 FROM gas
  UNION SELECT study_seq, 'intake_range', row_id, sheet, animal_id, dmi_kg, 50 FROM intake_records
  UNION SELECT study_seq, 'milk_range', row_id, sheet, animal_id, milk_kg, 100 FROM production_records
  UNION SELECT study_seq, 'weight_range', row_id, sheet, animal_id, weight_kg, 1500 FROM production_records
), failures AS (
  SELECT study_seq, rule_name, row_id, sheet, animal_id, x AS bad_number FROM numbers WHERE x <= 0 OR x > top
  UNION
  SELECT study_seq, 'gas_required', row_id, sheet, animal_id, NULL
  FROM gas WHERE animal_id IS NULL OR measured_at IS NULL OR ch4 IS NULL
  UNION
  SELECT study_seq, 'gas_unique', row_id, sheet, animal_id, NULL
  FROM gas WHERE animal_id IS NOT NULL AND measured_at IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY study_seq, sheet, animal_id, measured_at) > 1
  UNION
  SELECT study_seq, 'gas_animal_known', row_id, sheet, animal_id, NULL
  FROM gas ANTI JOIN animals USING (study_seq, animal_id) WHERE animal_id IS NOT NULL
  UNION
  SELECT study_seq, 'sex_allowed', row_id, 'AnimalCharacteristics', animal_id, NULL
  FROM animals WHERE sex NOT IN ('F', 'M')
)
SELECT study_seq, coalesce(f.rule_name, 'none') AS rule_name, coalesce(row_id, 0) AS row_id, sheet, animal_id,
  bad_number, if(f.rule_name IS NULL, 'fully verified', 'revise') AS verdict
FROM passing LEFT JOIN failures f USING (study_seq)
