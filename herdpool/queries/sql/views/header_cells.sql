SELECT study_seq, revision, sheet, generate_subscripts(cells, 1)::INT AS column_no,
  regexp_replace(lower(unnest(cells)), '[^a-z0-9]', '', 'g') AS column_name
FROM (SELECT DISTINCT * FROM sheet_rows WHERE row_no = 1)
