-- uses: animal_breeds
WITH entries AS (
  SELECT entry, count(*) AS n_rows, count(DISTINCT study_seq) AS n_studies
  FROM animal_breeds WHERE outcome = 'unknown' GROUP BY ALL
), pairs AS (
  -- levenshtein counts bytes here, so other characters are first mapped to single control bytes.
  SELECT entry, breed, line_no,
    array_to_string(list_distinct(regexp_extract_all(entry || lower(breed), '[^ -~]')), '') AS wide,
    array_to_string([chr(code::INT) FOR code IN range(1, 32)], '') AS narrow,
    levenshtein(translate(entry, coalesce(wide, ''), narrow), translate(lower(breed), coalesce(wide, ''), narrow))
      AS edits
  FROM entries JOIN breeds ON abs(length(entry) - length(breed)) <= 2
)
SELECT entries.*, breed AS suggestion, edits::INT AS edit_distance
FROM entries LEFT JOIN (FROM pairs WHERE edits <= 2) USING (entry)
QUALIFY row_number() OVER (PARTITION BY entry ORDER BY edits, line_no) = 1
