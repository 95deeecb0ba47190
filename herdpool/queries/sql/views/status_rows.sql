SELECT DISTINCT *,
  15 - len(list_filter(
    list_value(*COLUMNS(* EXCLUDE (entry_id, study_seq, saved_at, row_label))),
    lambda status: status IN ('Completed', 'Not relevant')
  ))::INT AS n_open
FROM checklists
WHERE row_label = 'Status'
