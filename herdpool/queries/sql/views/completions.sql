-- uses: status_rows
SELECT study_seq, make_timestamp(epoch_us(min(saved_at)))::DATE AS completed_on
FROM status_rows s
WHERE NOT EXISTS (
  FROM status_rows o
  WHERE o.study_seq = s.study_seq AND o.n_open > 0 AND (o.saved_at, o.entry_id) >= (s.saved_at, s.entry_id)
)
GROUP BY ALL
