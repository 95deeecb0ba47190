WITH RECURSIVE tags AS (
  SELECT DISTINCT row_id, tag
  FROM (SELECT row_id, unnest(['e' || upper(trim(ear_tag, ' ')), 'r' || upper(trim(rfid, ' '))]) AS tag FROM animals)
  WHERE regexp_matches(tag, '[0-9]')
), reach(row_id, origin) AS (
  SELECT row_id, row_id FROM animals
  UNION
  SELECT other.row_id, origin FROM reach JOIN tags own USING (row_id) JOIN tags other USING (tag)
  WHERE other.row_id > origin
), members AS (
  SELECT row_id, study_seq, min(origin) AS identity_id FROM reach JOIN animals USING (row_id) GROUP BY ALL
)
SELECT row_id, identity_id, count(*) OVER same AS n_rows, count(DISTINCT study_seq) OVER same AS n_studies
FROM members
WINDOW same AS (PARTITION BY identity_id)
