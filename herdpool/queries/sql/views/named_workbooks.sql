SELECT * EXCLUDE (parts),
  try_cast(parts.seq AS BIGINT) AS study_seq, nullif(parts.lab, '') AS lab, try_cast(parts.own AS INT) AS study_no
FROM (
  SELECT *, regexp_extract(file_name, '^([0-9]{1,18})_([^\r\n]+)_([0-9]{1,9})(?:\.xlsx)?$', ['seq', 'lab', 'own'])
    AS parts
  FROM workbooks
)
