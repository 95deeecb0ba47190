SELECT DISTINCT *, make_timestamp(epoch_us(measured_at)) AS utc_time, utc_time::DATE AS utc_date
FROM gas_measurements
WHERE animal_id IS NOT NULL AND measured_at IS NOT NULL AND ch4 > 0 AND ch4 <= 1500
