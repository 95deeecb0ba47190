-- uses: weighings
SELECT * EXCLUDE (slope), CASE WHEN n_weighings > 1 THEN if(abs(slope) < 1e-9, 0, slope) END AS gain_kg_per_day
FROM (
  SELECT study_seq, animal_id, count(*) AS n_weighings, min(record_date) AS first_date, max(record_date) AS last_date,
    avg(weight_kg) AS weight_mean, weight_mean ** 0.75 AS metabolic_weight,
    regr_slope(weight_kg, record_date - DATE '2024-01-01') AS slope
  FROM weighings GROUP BY study_seq, animal_id
)
