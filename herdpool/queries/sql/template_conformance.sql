-- uses: latest_revisions, template_columns, header_cells
WITH sheets AS (
  SELECT study_seq, revision, sheet, bool_or(row_no = 1) AS has_header
  FROM sheet_rows JOIN latest_revisions USING (study_seq, revision)
  WHERE sheet IN (SELECT sheet FROM template_columns)
  GROUP BY ALL
), names AS (
  SELECT study_seq, sheet, has_header, column_name, sum(found) AS n_found, sum(1 - found) AS n_expected
  FROM (
    SELECT sheets.*, column_name, 0 AS found FROM sheets JOIN template_columns USING (sheet)
    UNION ALL
    SELECT sheets.*, column_name, 1 FROM sheets JOIN header_cells USING (study_seq, revision, sheet)
    WHERE column_name <> ''
  )
  GROUP BY ALL
)
SELECT study_seq, sheet, has_header,
  coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (n_found = 0), '') AS missing_columns,
  coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (n_expected = 0), '') AS unknown_columns,
  coalesce(string_agg(column_name, ',' ORDER BY column_name) FILTER (n_found > 1), '') AS doubled_columns,
  bool_and(n_found = n_expected) AS conforms
FROM names
GROUP BY ALL
