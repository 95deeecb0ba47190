-- uses: breeds
WITH entries AS (
  SELECT DISTINCT row_id, study_seq, animal_id, lower(nullif(nullif(trim(breed, ' '), ''), '-')) AS entry FROM animals
), hits AS (
  SELECT row_id, breed, code3, list_position([lower(breed), lower(code3), lower(code2)], entry) AS level
  FROM entries JOIN breeds ON entry IN (lower(breed), lower(code3), lower(code2))
  QUALIFY level = min(level) OVER (PARTITION BY row_id)
)
SELECT row_id, study_seq, animal_id, entry,
  CASE WHEN entry IS NULL THEN 'missing' WHEN count(level) = 0 THEN 'unknown'
    WHEN count(level) > 1 THEN 'ambiguous' ELSE 'matched' END AS outcome,
  ['name', 'code3', 'code2'][min(level)] AS matched_on,
  CASE WHEN count(level) = 1 THEN min(breed) END AS breed_name,
  CASE WHEN count(level) = 1 THEN min(code3) END AS code3
FROM entries LEFT JOIN hits USING (row_id)
GROUP BY row_id, study_seq, animal_id, entry
