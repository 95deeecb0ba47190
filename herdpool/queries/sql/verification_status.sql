-- uses: template_cells
WITH failed AS (
  SELECT DISTINCT study_seq, revision, sheet, row_no
  FROM (SELECT *, try_cast(valid AS DOUBLE) AS number FROM template_cells)
  WHERE valid IS NULL
    OR (column_name = 'weightkg' AND (number <= 0 OR number > 1500))
    OR (column_name = 'percent' AND (number <= 0 OR number > 100))
), runs AS (
  SELECT study_seq, revision, count(row_no) AS n_failed
  FROM (SELECT DISTINCT study_seq, revision FROM sheet_rows) LEFT JOIN failed USING (study_seq, revision)
  GROUP BY ALL
)
SELECT study_seq, count(*) AS n_runs, max(revision) AS latest_revision,
  arg_min(n_failed, revision) AS first_failed, arg_max(n_failed, revision) AS latest_failed,
  min(revision) FILTER (n_failed = 0) AS first_clean_revision, latest_failed = 0 AS verified
FROM runs
GROUP BY study_seq
