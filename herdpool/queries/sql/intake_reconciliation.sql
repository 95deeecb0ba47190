WITH usable AS (
  SELECT DISTINCT * FROM intake_records
  WHERE animal_id IS NOT NULL AND record_date IS NOT NULL AND dmi_kg > 0 AND dmi_kg <= 50
)
SELECT study_seq, animal_id, record_date,
  arg_max(dmi_kg, row_id) FILTER (sheet = 'IntakePerDay') AS daily_kg,
  sum(dmi_kg) FILTER (sheet = 'IntakeIntraday') AS intraday_kg,
  count(*) FILTER (sheet = 'IntakeIntraday') AS n_visits,
  CASE WHEN n_visits = 0 THEN 'daily_only' WHEN daily_kg IS NULL THEN 'intraday_only'
    WHEN round(abs(daily_kg - intraday_kg), 6) <= 0.1 THEN 'agree' ELSE 'differ' END AS finding
FROM usable
WHERE study_seq IN (SELECT study_seq FROM usable WHERE sheet = 'IntakeIntraday')
GROUP BY study_seq, animal_id, record_date
