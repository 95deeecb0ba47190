-- uses: listed_tables
WITH pairs AS (
  SELECT *, lag(pull_id) OVER (PARTITION BY recipient_id ORDER BY pull_id) AS previous_pull_id
  FROM (SELECT DISTINCT pull_id, recipient_id FROM share_responses)
  QUALIFY previous_pull_id IS NOT NULL
), later AS (
  SELECT pull_id, share_name, schema_name, table_name, recipient_id, previous_pull_id
  FROM pairs JOIN listed_tables USING (pull_id)
), earlier AS (
  SELECT p.pull_id, share_name, schema_name, table_name, recipient_id, previous_pull_id
  FROM pairs p JOIN listed_tables t ON t.pull_id = previous_pull_id
)
SELECT *, 'added' AS change_kind FROM (FROM later EXCEPT FROM earlier)
UNION ALL
SELECT *, 'removed' FROM (FROM earlier EXCEPT FROM later)
