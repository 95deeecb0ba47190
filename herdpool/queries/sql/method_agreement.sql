-- uses: readings
SELECT study_seq, count(*) AS n_animals, avg(x) AS feeder_mean, avg(y) AS chamber_mean, avg(x) / avg(y) AS mean_ratio,
  sqrt(avg((x - y) ** 2)) AS rms_difference,
  CASE WHEN count(*) > 2 THEN 2 * covar_pop(x, y) / nullif(var_pop(x) + var_pop(y) + (avg(x) - avg(y)) ** 2, 0)
  END AS concordance
FROM (SELECT study_seq, animal_id, avg(ch4) AS x FROM readings WHERE sheet = 'GreenFeedGasMeasurement' GROUP BY ALL)
JOIN (SELECT study_seq, animal_id, avg(ch4) AS y FROM readings WHERE sheet = 'RespirationChamberMeasurement'
GROUP BY ALL)
  USING (study_seq, animal_id)
GROUP BY ALL
