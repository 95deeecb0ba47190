-- uses: readings
SELECT (3 - bit_count(grouping(lab, sheet, utc_year)))::INT AS level_no, lab, sheet, utc_year, count(*) AS n_readings,
  count(DISTINCT (study_seq, animal_id)) AS n_animals, count(DISTINCT study_seq) AS n_studies
FROM (SELECT *, year(utc_date)::INT AS utc_year FROM readings) JOIN studies USING (study_seq)
GROUP BY ROLLUP (lab, sheet, utc_year)
HAVING count(*) > 0
