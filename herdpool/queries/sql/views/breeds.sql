WITH records AS (
  SELECT line_no, regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1) AS raw,
    [CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END FOR field IN raw] AS unquoted,
    [nullif(nullif(trim(field, ' '), ''), '-') FOR field IN unquoted] AS fields
  FROM breed_lines
  WHERE line_text <> '' AND line_no > (SELECT min(line_no) FROM breed_lines)
)
SELECT line_no, fields[1] AS breed, fields[2] AS code3, fields[3] AS code2, fields[4] AS annex FROM records
