SELECT row_id, study_seq, animal_id, nullif(ear_tag, '') AS ear_tag, nullif(rfid, '') AS rfid, nullif(sex, '') AS sex,
  nullif(breed, '') AS breed, birth_date, nullif(treatment_group, '') AS treatment_group, nullif(remarks, '') AS remarks
FROM animals
