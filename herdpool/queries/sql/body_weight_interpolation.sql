-- uses: weighings
WITH days AS (
  SELECT study_seq, animal_id, unnest(generate_series(min(record_date), max(record_date), INTERVAL 1 DAY))::DATE AS day
  FROM weighings GROUP BY study_seq, animal_id
)
SELECT d.study_seq, d.animal_id, day AS record_date,
  a.weight_kg + (b.weight_kg - a.weight_kg) * (day - a.record_date) / greatest(b.record_date - a.record_date, 1)
    AS weight_kg,
  a.record_date = day AS weighed
FROM days d
ASOF JOIN weighings a ON a.study_seq = d.study_seq AND a.animal_id = d.animal_id AND a.record_date <= day
ASOF JOIN weighings b ON b.study_seq = d.study_seq AND b.animal_id = d.animal_id AND b.record_date >= day
