-- uses: readings, animal_breeds
WITH measured AS (
  SELECT *, ch4 / avg(ch4) OVER (PARTITION BY study_seq) AS relative_value
  FROM (SELECT study_seq, animal_id, avg(ch4) AS ch4 FROM readings GROUP BY ALL)
), listed AS (
  FROM animal_breeds QUALIFY row_id = max(row_id) OVER (PARTITION BY study_seq, animal_id)
)
SELECT breed_name, count(*) AS n_animals, count(DISTINCT study_seq) AS n_studies, avg(ch4) AS ch4_mean,
  avg(relative_value) AS relative_mean
FROM measured JOIN listed USING (study_seq, animal_id)
WHERE breed_name IS NOT NULL
GROUP BY ALL
