SELECT study_seq, max(revision) AS revision FROM sheet_rows GROUP BY ALL
