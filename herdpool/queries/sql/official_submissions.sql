-- uses: named_workbooks
WITH access AS (
  SELECT workbook_id, study_seq, lower(trim(data_manager, ' ')) AS manager,
    nullif(lower(trim(unnest(list_append(shared_with, NULL)), ' ')), '') AS address
  FROM named_workbooks LEFT JOIN studies USING (study_seq)
  WHERE copy_kind = 'shared'
)
SELECT workbook_id, study_seq, coalesce(bool_or(address = manager), false) AS manager_has_access,
  (count(DISTINCT address) FILTER (address IS DISTINCT FROM manager))::INT AS n_others, n_others > 0 AS wrongly_shared
FROM access
GROUP BY workbook_id, study_seq
