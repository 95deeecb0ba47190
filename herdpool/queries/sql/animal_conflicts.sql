WITH days AS (
  SELECT study_seq, animal_id, record_date FROM intake_records
  UNION SELECT study_seq, animal_id, record_date FROM production_records
  UNION SELECT study_seq, animal_id, make_timestamp(epoch_us(measured_at))::DATE FROM gas_measurements
), last_entries AS (
  FROM animals QUALIFY row_id = max(row_id) OVER (PARTITION BY study_seq, animal_id)
), entries AS (
  SELECT study_seq, animal_id, unnest(['sex_differs', 'birth_date_differs', 'group_differs']) AS finding,
    unnest([nullif(lower(trim(sex, ' ')), ''), birth_date::TEXT, treatment_group]) AS entered
  FROM animals WHERE animal_id IS NOT NULL
)
SELECT study_seq, animal_id, finding FROM entries GROUP BY ALL HAVING count(DISTINCT entered) > 1
UNION
SELECT study_seq, animal_id, 'measured_before_birth'
FROM last_entries JOIN days USING (study_seq, animal_id)
WHERE record_date < birth_date
