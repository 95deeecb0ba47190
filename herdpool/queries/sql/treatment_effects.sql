-- uses: treated_readings
SELECT *, ch4_mean / max(ch4_mean) FILTER (treatment = 'control') OVER (PARTITION BY study_seq, sheet)
  AS ratio_to_control
FROM (
  SELECT study_seq, sheet, treatment, count(*) AS n_animals, avg(ch4) AS ch4_mean, stddev_samp(ch4) AS ch4_sd
  FROM (SELECT study_seq, sheet, treatment, animal_id, avg(ch4) AS ch4 FROM treated_readings GROUP BY ALL)
  GROUP BY ALL
)
