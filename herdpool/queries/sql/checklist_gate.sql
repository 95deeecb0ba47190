-- uses: latest_status, completions
SELECT study_seq, coalesce(l.n_open = 0, false) AS passed, coalesce(l.n_open, 15) AS n_open, completed_on
FROM studies LEFT JOIN latest_status l USING (study_seq) LEFT JOIN completions USING (study_seq)
