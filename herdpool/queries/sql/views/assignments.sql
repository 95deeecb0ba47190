WITH gas AS (
  SELECT DISTINCT row_id, study_seq, animal_id, make_timestamp(epoch_us(measured_at))::DATE AS day FROM gas_measurements
), listed AS (
  FROM animals QUALIFY row_number() OVER (PARTITION BY study_seq, animal_id ORDER BY row_id DESC) = 1
)
SELECT g.row_id,
  CASE WHEN g.animal_id IS NULL OR day IS NULL THEN 'no_key' WHEN a.row_id IS NULL THEN 'unknown_animal'
    WHEN a.treatment_group IS NULL THEN 'no_group' WHEN p.row_id IS NULL THEN 'no_period'
      ELSE 'assigned' END AS outcome,
  p.row_id AS period_row_id, treatment, diet_code
FROM gas g
LEFT JOIN listed a ON a.study_seq = g.study_seq AND a.animal_id = g.animal_id
LEFT JOIN trial_periods p ON p.study_seq = g.study_seq AND p.treatment_group = a.treatment_group
  AND period_start <= day AND day <= coalesce(period_end, 'infinity'::DATE)
QUALIFY row_number() OVER (PARTITION BY g.row_id ORDER BY period_start DESC, p.row_id DESC) = 1
