-- uses: named_workbooks
WITH online AS (FROM named_workbooks WHERE copy_kind = 'shared')
SELECT study_seq, min(workbook_id) AS workbook_id, count(workbook_id) AS n_workbooks,
  CASE WHEN count(s.lab) = 0 THEN 'unregistered' WHEN n_workbooks = 0 THEN 'missing'
    WHEN n_workbooks > 1 THEN 'duplicate'
    WHEN bool_or(w.lab = s.lab AND w.study_no = s.study_no) THEN 'ok' ELSE 'name_mismatch' END AS finding
FROM studies s FULL JOIN (FROM online WHERE study_seq IS NOT NULL) w USING (study_seq)
GROUP BY study_seq
UNION ALL
SELECT NULL, workbook_id, 1, 'malformed' FROM online WHERE study_seq IS NULL
