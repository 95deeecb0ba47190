-- uses: weighings
SELECT w.*, p.record_date AS previous_date, p.weight_kg AS previous_kg, w.weight_kg - p.weight_kg AS change_kg
FROM weighings w
ASOF JOIN weighings p ON p.study_seq = w.study_seq AND p.animal_id = w.animal_id AND p.record_date < w.record_date
WHERE round(abs(change_kg), 6) > 20 + 3 * (w.record_date - p.record_date)
