-- uses: treated_readings
WITH arms AS (
  SELECT study_seq, treatment, avg(ch4) AS m, var_samp(ch4) / (count(*) * m * m) AS v
  FROM (SELECT study_seq, treatment, animal_id, avg(ch4) AS ch4 FROM treated_readings GROUP BY ALL)
  GROUP BY study_seq, treatment
  HAVING count(*) > 1
), effects AS (
  SELECT t.treatment, ln(t.m / c.m) AS y, t.v + c.v AS v
  FROM arms t JOIN arms c USING (study_seq)
  WHERE c.treatment = 'control' AND t.treatment <> 'control' AND t.v + c.v > 0
), centres AS (
  SELECT treatment, sum(y / v) / sum(1 / v) AS fixed FROM effects GROUP BY ALL
), spreads AS (
  SELECT treatment, fixed, if(count(*) = 1, 0, greatest(
    0, (sum((y - fixed) ** 2 / v) - (count(*) - 1)) / (sum(1 / v) - sum(1 / v / v) / sum(1 / v))
  )) AS tau2
  FROM effects JOIN centres USING (treatment)
  GROUP BY ALL
)
SELECT treatment, count(*) AS n_studies, exp(fixed) AS ratio_fixed,
  exp(sum(y / (v + tau2)) / sum(1 / (v + tau2))) AS ratio_random, sqrt(1 / sum(1 / (v + tau2))) AS se_random
FROM effects JOIN spreads USING (treatment)
GROUP BY ALL
