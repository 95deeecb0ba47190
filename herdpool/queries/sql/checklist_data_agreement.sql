-- uses: checklist_cells, pooled_rows
SELECT c.study_seq, c.sheet, count(DISTINCT row_id) AS n_rows,
  CASE WHEN cell = 'Completed' AND n_rows = 0 THEN 'completed_but_empty'
    WHEN cell = 'Not relevant' AND n_rows > 0 THEN 'not_relevant_but_filled' END AS finding
FROM checklist_cells c LEFT JOIN pooled_rows p ON p.study_seq = c.study_seq AND lower(p.sheet) = c.sheet
WHERE row_label = 'Status'
  AND c.sheet NOT IN ('digestibility', 'greenfeedsettings', 'greenfeeddatafilereference', 'respirationchambersettings')
GROUP BY c.study_seq, c.sheet, cell
HAVING finding IS NOT NULL
