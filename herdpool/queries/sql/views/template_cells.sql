-- uses: template_columns, header_cells
SELECT study_seq, revision, sheet, row_no, column_name, kind, column_no, cells[column_no] AS raw_text,
  nullif(trim(raw_text, ' '), '') AS entered,
  CASE WHEN CASE kind
    WHEN 'id' THEN regexp_full_match(entered, '[0-9]{1,18}')
    WHEN 'number' THEN regexp_full_match(entered, '-?[0-9]+(\.[0-9]+)?')
    WHEN 'date' THEN regexp_full_match(entered, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND year(try_cast(entered AS DATE)) > 0
    ELSE true
  END THEN entered END AS valid
FROM (SELECT DISTINCT * FROM sheet_rows)
JOIN template_columns USING (sheet)
LEFT JOIN (
  SELECT study_seq, revision, sheet, column_name, min(column_no) AS column_no FROM header_cells GROUP BY ALL
) USING (study_seq, revision, sheet, column_name)
WHERE row_no > 1 AND len(list_filter(cells, lambda cell: trim(cell, ' ') <> '')) > 0
