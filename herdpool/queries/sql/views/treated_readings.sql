-- uses: readings, assignments
SELECT study_seq, animal_id, sheet, ch4, lower(trim(treatment, ' ')) AS treatment
FROM readings JOIN assignments USING (row_id)
WHERE trim(assignments.treatment, ' ') <> ''
