SELECT study_seq, row_label, sheet, cell
FROM (
  FROM checklists
  QUALIFY row_number() OVER (PARTITION BY study_seq, row_label ORDER BY saved_at DESC, entry_id DESC) = 1
) UNPIVOT INCLUDE NULLS (cell FOR sheet IN (COLUMNS(* EXCLUDE (entry_id, study_seq, saved_at, row_label))))
