-- uses: readings
SELECT *, avg(ch4_mean) OVER seven_days AS ch4_7d, (count(*) OVER seven_days)::INT AS n_days_7d
FROM (
  SELECT study_seq, animal_id, sheet, utc_date, count(*) AS n_readings, avg(ch4) AS ch4_mean,
    avg(co2) FILTER (co2 > 0 AND co2 <= 30000) AS co2_mean
  FROM readings GROUP BY ALL
)
WINDOW seven_days AS (PARTITION BY study_seq, animal_id, sheet ORDER BY utc_date RANGE INTERVAL 6 DAYS PRECEDING)
