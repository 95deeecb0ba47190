-- uses: current_rows
WITH stored AS (
  FROM production_records WHERE sheet = 'BodyWeight' AND animal_id IS NOT NULL AND record_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY study_seq, animal_id, record_date ORDER BY row_id DESC) = 1
), revised AS (
  FROM current_rows WHERE sheet = 'BodyWeight' AND animal_id IS NOT NULL AND record_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY study_seq, animal_id, record_date ORDER BY row_no DESC) = 1
), paired AS (
  SELECT study_seq, animal_id, record_date, s.weight_kg AS old_weight_kg, r.weight_kg AS revised_kg,
    CASE WHEN study_seq NOT IN (SELECT study_seq FROM revised) THEN 'untouched' WHEN row_id IS NULL THEN 'inserted'
      WHEN row_no IS NULL THEN 'deleted' WHEN s.weight_kg IS DISTINCT FROM r.weight_kg THEN 'updated'
      ELSE 'unchanged' END AS merge_action
  FROM stored s FULL JOIN revised r USING (study_seq, animal_id, record_date)
)
SELECT study_seq, animal_id, record_date, old_weight_kg,
  if(merge_action = 'untouched', old_weight_kg, revised_kg) AS new_weight_kg, merge_action
FROM paired
