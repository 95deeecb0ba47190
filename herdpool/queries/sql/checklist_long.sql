-- uses: checklist_cells
SELECT study_seq, sheet,
  max(cell) FILTER (row_label = 'Status') AS status, max(cell) FILTER (row_label = 'Notes') AS notes
FROM checklist_cells
GROUP BY ALL
