-- uses: status_rows
WITH known AS (
  SELECT *, make_timestamp(epoch_us(saved_at))::DATE AS day FROM status_rows WHERE day <= DATE '2026-06-01'
), lasting AS (
  FROM known QUALIFY max(n_open) OVER (PARTITION BY study_seq ORDER BY saved_at DESC, entry_id DESC) = 0
), dated AS (
  SELECT study_seq, links_received + 30 AS due_on, completed_on,
    coalesce(completed_on, DATE '2026-06-01') - due_on AS delay
  FROM studies LEFT JOIN (SELECT study_seq, min(day) AS completed_on FROM lasting GROUP BY ALL) USING (study_seq)
)
SELECT study_seq, due_on, completed_on,
  CASE WHEN due_on IS NULL THEN 'unknown' WHEN completed_on <= due_on THEN 'on_time'
    WHEN completed_on > due_on THEN 'late'
    WHEN delay <= 0 THEN 'open' ELSE 'overdue' END AS deadline_state,
  CASE WHEN due_on IS NOT NULL THEN greatest(delay, 0)::INT END AS days_over
FROM dated
