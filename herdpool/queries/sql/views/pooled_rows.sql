SELECT 'animals' AS table_name, row_id, study_seq, 'AnimalCharacteristics' AS sheet, animal_id FROM animals
UNION ALL SELECT 'trial_periods', row_id, study_seq, 'ExperimentalDesign', NULL FROM trial_periods
UNION ALL SELECT 'diet_entries', row_id, study_seq, sheet, NULL FROM diet_entries
UNION ALL SELECT 'intake_records', row_id, study_seq, sheet, animal_id FROM intake_records
UNION ALL SELECT 'production_records', row_id, study_seq, sheet, animal_id FROM production_records
UNION ALL SELECT 'gas_measurements', row_id, study_seq, sheet, animal_id FROM gas_measurements
