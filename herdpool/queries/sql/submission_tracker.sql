-- uses: named_workbooks, passing
SELECT lab, count(*) AS n_studies,
  count(*) FILTER (study_seq IN (SELECT study_seq FROM named_workbooks WHERE copy_kind = 'shared')) AS n_with_workbook,
  count(*) FILTER (study_seq IN (SELECT study_seq FROM status_rows)) AS n_started,
  count(*) FILTER (study_seq IN (FROM passing)) AS n_passed,
  count(*) FILTER (
    study_seq IN (SELECT study_seq FROM sheet_rows GROUP BY study_seq HAVING count(DISTINCT revision) > 1)
  ) AS n_revised,
  max(saved_at) AS last_saved_at
FROM studies LEFT JOIN (SELECT study_seq, max(saved_at) AS saved_at FROM checklists GROUP BY ALL) USING (study_seq)
GROUP BY lab
