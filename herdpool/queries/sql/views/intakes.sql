SELECT DISTINCT *
FROM intake_records
WHERE sheet = 'IntakePerDay' AND animal_id IS NOT NULL AND dmi_kg > 0 AND dmi_kg <= 50
