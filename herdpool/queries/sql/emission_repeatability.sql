-- uses: readings
WITH days AS (
  SELECT *, avg(x) OVER animal AS animal_mean, count(*) OVER animal AS n,
    avg(x) OVER (PARTITION BY study_seq, sheet) AS mean
  FROM (SELECT study_seq, sheet, animal_id, utc_date, avg(ch4) AS x FROM readings GROUP BY ALL)
  WINDOW animal AS (PARTITION BY study_seq, sheet, animal_id)
), squares AS (
  SELECT study_seq, sheet, count(DISTINCT animal_id) AS n_animals, count(*) AS n_days,
    sum((animal_mean - mean) ** 2) / nullif(n_animals - 1, 0) AS ms_between,
    sum((x - animal_mean) ** 2) / nullif(n_days - n_animals, 0) AS ms_within,
    (ms_between - least(ms_within, ms_between)) / ((n_days - sum(n) / n_days) / nullif(n_animals - 1, 0))
      AS between_animals
  FROM days
  GROUP BY study_seq, sheet
)
SELECT * EXCLUDE (between_animals), between_animals / nullif(between_animals + ms_within, 0) AS repeatability
FROM squares
