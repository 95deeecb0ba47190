-- uses: passing
WITH gas AS (SELECT DISTINCT * FROM gas_measurements), checks(study_seq, row_id, rule_name, ok) AS (
  SELECT study_seq, row_id, 'gas_required', animal_id IS NOT NULL AND measured_at IS NOT NULL AND ch4 IS NOT NULL
  FROM gas
  UNION
  SELECT study_seq, row_id, 'gas_unique', count(*) OVER (PARTITION BY study_seq, sheet, animal_id, measured_at) = 1
  FROM gas WHERE animal_id IS NOT NULL AND measured_at IS NOT NULL
  UNION
  SELECT study_seq, row_id, 'gas_animal_known',
    EXISTS (FROM animals a WHERE a.study_seq = gas.study_seq AND a.animal_id = gas.animal_id)
  FROM gas WHERE animal_id IS NOT NULL
  UNION SELECT study_seq, row_id, 'ch4_range', ch4 > 0 AND ch4 <= 1500 FROM gas
  UNION SELECT study_seq, row_id, 'intake_range', dmi_kg > 0 AND dmi_kg <= 50 FROM intake_records
  UNION SELECT study_seq, row_id, 'milk_range', milk_kg > 0 AND milk_kg <= 100 FROM production_records
  UNION SELECT study_seq, row_id, 'weight_range', weight_kg > 0 AND weight_kg <= 1500 FROM production_records
  UNION SELECT study_seq, row_id, 'sex_allowed', sex IN ('F', 'M') FROM animals
), lines AS (
  SELECT study_seq, unnest(['gas_required', 'gas_unique', 'gas_animal_known', 'ch4_range', 'intake_range',
    'milk_range', 'weight_range', 'sex_allowed']) AS rule_name
  FROM passing
)
SELECT study_seq, rule_name, count(ok) AS n_checked, count(*) FILTER (NOT ok) AS n_failed
FROM lines LEFT JOIN checks USING (study_seq, rule_name)
GROUP BY ALL
