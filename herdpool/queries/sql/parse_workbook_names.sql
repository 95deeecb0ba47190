-- uses: named_workbooks
SELECT workbook_id, study_seq IS NOT NULL AS name_ok, study_seq, lab, study_no FROM named_workbooks
