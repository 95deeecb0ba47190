-- uses: template_cells, latest_revisions
SELECT study_seq, sheet, row_no, column_name, column_no,
  CASE WHEN entered IS NULL THEN 'blank' ELSE 'bad_' || kind END AS problem, raw_text
FROM template_cells JOIN latest_revisions USING (study_seq, revision)
WHERE column_no IS NOT NULL AND valid IS NULL
