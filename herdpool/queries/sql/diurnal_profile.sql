-- uses: readings
SELECT study_seq, sheet, hour(utc_time)::INT AS utc_hour, count(*) AS n_readings,
  count(DISTINCT animal_id) AS n_animals,
  count(*) / max(n_in_sheet) AS reading_share, median(ch4) AS ch4_median, avg(ch4 / animal_mean) AS relative_mean
FROM (
  SELECT *, avg(ch4) OVER (PARTITION BY study_seq, sheet, animal_id) AS animal_mean,
    count(*) OVER (PARTITION BY study_seq, sheet) AS n_in_sheet
  FROM readings
)
GROUP BY ALL
