WITH pairs AS (
  SELECT *, lag(revision) OVER (PARTITION BY study_seq ORDER BY revision) AS previous_revision
  FROM (SELECT DISTINCT study_seq, revision FROM sheet_rows)
  QUALIFY previous_revision IS NOT NULL
), contents AS (
  SELECT p.*, sheet, cells,
    count(DISTINCT row_no) FILTER (row_no > 1 AND r.revision = p.revision) AS n_new,
    count(DISTINCT row_no) FILTER (row_no > 1 AND r.revision = p.previous_revision) AS n_old
  FROM pairs p JOIN sheet_rows r ON r.study_seq = p.study_seq AND r.revision IN (p.revision, p.previous_revision)
  GROUP BY ALL
)
SELECT study_seq, revision, sheet, previous_revision, sum(least(n_new, n_old))::BIGINT AS n_kept,
  sum(n_new)::BIGINT - n_kept AS n_added, sum(n_old)::BIGINT - n_kept AS n_removed
FROM contents
GROUP BY study_seq, revision, sheet, previous_revision
