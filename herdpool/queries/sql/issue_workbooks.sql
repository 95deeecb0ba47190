SELECT study_seq,
  coalesce(study_seq >= 0 AND study_no >= 0 AND lab <> '' AND NOT contains(lab, '/'), false) AS issued,
  CASE WHEN issued THEN printf('%03d_%s_%d.xlsx', study_seq, lab, study_no) END AS file_name,
  CASE WHEN issued THEN 16 END AS n_sheets,
  CASE WHEN issued THEN nullif(lower(trim(data_manager, ' ')), '') END AS share_with
FROM studies
