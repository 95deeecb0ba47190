-- uses: status_rows
SELECT *
FROM status_rows
QUALIFY row_number() OVER (PARTITION BY study_seq ORDER BY saved_at DESC, entry_id DESC) = 1
