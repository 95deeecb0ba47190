-- uses: readings, intakes
SELECT study_seq, (row_number() OVER (PARTITION BY study_seq ORDER BY round(ch4 / dmi, 6), animal_id))::INT AS rank_no,
  animal_id, n_readings, ch4 / dmi AS ch4_yield
FROM (SELECT study_seq, animal_id, count(*) AS n_readings, avg(ch4) AS ch4 FROM readings GROUP BY ALL)
JOIN (SELECT study_seq, animal_id, avg(dmi_kg) AS dmi FROM intakes GROUP BY ALL) USING (study_seq, animal_id)
WHERE n_readings >= 20
QUALIFY rank_no <= 3
