SELECT study_seq, sheet, diet_code, count(*) AS n_components, round(sum(amount), 6) AS total_pct,
  CASE WHEN least(count(component), count(amount)) < count(*) THEN 'incomplete' WHEN min(amount) < 0 THEN 'negative'
    WHEN total_pct BETWEEN 99 AND 101 THEN 'ok' WHEN total_pct BETWEEN 0.99 AND 1.01 THEN 'fractions'
    ELSE 'off_total' END AS finding
FROM (SELECT DISTINCT * FROM diet_entries)
WHERE sheet IN ('FeedComponents', 'GreenFeedPelletComponents') AND diet_code IS NOT NULL
GROUP BY study_seq, sheet, diet_code
