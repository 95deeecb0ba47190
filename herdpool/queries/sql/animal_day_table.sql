-- uses: readings, intakes
SELECT *, ch4 / dmi_kg AS ch4_yield, ch4 / milk_kg AS ch4_intensity
FROM (
  SELECT study_seq, animal_id, utc_date,
    avg(ch4) AS ch4, avg(dmi_kg) AS dmi_kg, avg(milk_kg) AS milk_kg, avg(weight_kg) AS weight_kg
  FROM (
    SELECT study_seq, animal_id, utc_date, ch4 FROM readings
    UNION ALL BY NAME
    SELECT study_seq, animal_id, record_date AS utc_date, dmi_kg FROM intakes
    UNION ALL BY NAME
    SELECT DISTINCT row_id, study_seq, animal_id, record_date AS utc_date, milk_kg
    FROM production_records WHERE sheet = 'Milk' AND milk_kg > 0 AND milk_kg <= 100
    UNION ALL BY NAME
    SELECT DISTINCT row_id, study_seq, animal_id, record_date AS utc_date, weight_kg
    FROM production_records WHERE sheet = 'BodyWeight' AND weight_kg > 0 AND weight_kg <= 1500
  )
  WHERE animal_id IS NOT NULL AND utc_date IS NOT NULL
  GROUP BY ALL
)
