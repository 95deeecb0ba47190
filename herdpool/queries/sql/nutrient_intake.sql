WITH days AS (
  SELECT study_seq, animal_id, record_date,
    coalesce(arg_max(dmi_kg, row_id) FILTER (sheet = 'IntakePerDay'), sum(dmi_kg)) AS dmi_kg
  FROM (SELECT DISTINCT * FROM intake_records)
  WHERE animal_id IS NOT NULL AND record_date IS NOT NULL AND dmi_kg > 0 AND dmi_kg <= 50
  GROUP BY ALL
), listed AS (
  FROM animals QUALIFY row_number() OVER (PARTITION BY study_seq, animal_id ORDER BY row_id DESC) = 1
), fed AS (
  SELECT study_seq, animal_id, record_date, dmi_kg, diet_code
  FROM days JOIN listed USING (study_seq, animal_id) JOIN trial_periods p USING (study_seq, treatment_group)
  WHERE period_start <= record_date AND record_date <= coalesce(period_end, 'infinity'::DATE)
  QUALIFY row_number() OVER (
    PARTITION BY study_seq, animal_id, record_date ORDER BY period_start DESC, p.row_id DESC
  ) = 1
), contents AS (
  SELECT study_seq, diet_code, component AS nutrient, arg_max(amount, row_id) AS amount
  FROM diet_entries
  WHERE sheet = 'DietNutrientComposition' AND trim(component, ' ') <> '' AND amount > 0 AND amount <= 100
  GROUP BY ALL
)
SELECT study_seq, animal_id, record_date, nutrient, diet_code, dmi_kg, dmi_kg * amount / 100 AS nutrient_kg
FROM fed JOIN contents USING (study_seq, diet_code)
