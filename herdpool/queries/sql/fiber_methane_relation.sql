-- uses: readings, intakes
WITH fiber AS (
  SELECT study_seq, component AS fiber_code, avg(amount) AS x
  FROM (SELECT DISTINCT * FROM diet_entries)
  WHERE sheet = 'DietNutrientComposition' AND regexp_full_match(component, 'a?[AN]DF(om)?') AND amount > 0
    AND amount <= 100
  GROUP BY ALL
), yields AS (
  SELECT study_seq, ch4 / dmi AS y
  FROM (SELECT study_seq, avg(ch4) AS ch4 FROM readings GROUP BY ALL)
  JOIN (SELECT study_seq, avg(dmi_kg) AS dmi FROM intakes GROUP BY ALL) USING (study_seq)
)
SELECT fiber_code, count(*) AS n_studies, avg(x) AS fiber_mean, avg(y) AS yield_mean,
  CASE WHEN count(*) > 2 AND stddev_pop(x) > 1e-12 THEN regr_slope(y, x) END AS slope,
  yield_mean - slope * fiber_mean AS intercept
FROM fiber JOIN yields USING (study_seq)
GROUP BY fiber_code
