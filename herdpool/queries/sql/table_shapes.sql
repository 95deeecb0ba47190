SELECT 'animals' AS stem, 1 AS list_no, count(*) AS n_rows, 10 AS n_cols FROM animals
UNION ALL SELECT 'trial_periods', 2, count(*), 9 FROM trial_periods
UNION ALL SELECT 'diet_entries', 3, count(*), 6 FROM diet_entries
UNION ALL SELECT 'intake_records', 4, count(*), 7 FROM intake_records
UNION ALL SELECT 'production_records', 5, count(*), 10 FROM production_records
UNION ALL SELECT 'gas_measurements', 6, count(*), 14 FROM gas_measurements
