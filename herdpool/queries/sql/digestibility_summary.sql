-- uses: current_rows
WITH by_animal AS (
  SELECT nutrient, lower(method_name) AS method_name, study_seq, animal_id, avg(digestibility_pct) AS pct
  FROM current_rows
  WHERE animal_id IS NOT NULL AND nutrient IS NOT NULL AND method_name IS NOT NULL
    AND digestibility_pct > 0 AND digestibility_pct <= 100
  GROUP BY ALL
)
SELECT nutrient, method_name, count(*) AS n_studies, sum(n)::BIGINT AS n_animals,
  avg(pct) AS mean_pct, min(pct) AS min_pct, max(pct) AS max_pct, stddev_samp(pct) AS sd_pct
FROM (SELECT nutrient, method_name, study_seq, count(*) AS n, avg(pct) AS pct FROM by_animal GROUP BY ALL)
GROUP BY ALL
