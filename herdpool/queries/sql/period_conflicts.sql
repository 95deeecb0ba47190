WITH periods AS (
  SELECT DISTINCT row_id, study_seq, treatment_group, period_start AS first_day,
    coalesce(period_end, DATE '99999-12-31') AS last_day,
    treatment_group IS NOT NULL AND period_start IS NOT NULL AND first_day <= last_day AS usable
  FROM trial_periods
)
SELECT p.row_id, p.usable,
  CASE WHEN p.usable THEN count(*) FILTER (o.first_day <= p.last_day AND p.first_day <= o.last_day) END AS n_overlaps,
  (min(greatest(p.first_day - o.last_day - 1, 0)) FILTER (p.usable AND o.first_day < p.first_day))::INT AS gap_days
FROM periods p
LEFT JOIN periods o
  ON o.usable AND o.study_seq = p.study_seq AND o.treatment_group = p.treatment_group AND o.row_id <> p.row_id
GROUP BY p.row_id, p.usable
