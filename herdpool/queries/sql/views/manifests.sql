SELECT *, list_filter([regexp_replace(line, '\r$', '') FOR line IN string_split(body, chr(10))],
  lambda line: line <> '') AS lines,
  CASE WHEN body IS NULL OR len(lines) < 2 THEN 'too_short'
    WHEN list_bool_or([NOT json_valid(line) FOR line IN lines[3:]]) THEN 'bad_line' END AS fault
FROM share_responses
WHERE request_kind = 'query'
