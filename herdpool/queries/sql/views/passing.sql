-- uses: latest_status
SELECT study_seq FROM studies JOIN latest_status USING (study_seq) WHERE n_open = 0
