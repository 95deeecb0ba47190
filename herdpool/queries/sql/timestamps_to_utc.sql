SELECT row_id, study_seq, sheet, animal_id, record_date, make_timestamp(epoch_us(fed_at)) AS fed_at, dmi_kg
FROM intake_records
