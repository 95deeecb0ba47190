WITH RECURSIVE entries AS (
  SELECT DISTINCT *
  FROM diet_entries
  WHERE sheet IN ('FeedComponents', 'GreenFeedPelletComponents') AND diet_code IS NOT NULL AND component IS NOT NULL
    AND amount > 0 AND amount <= 100
), paths AS (
  SELECT study_seq, diet_code, component, amount AS pct, [diet_code] AS visited FROM entries
  UNION ALL
  SELECT p.study_seq, p.diet_code, e.component, pct * amount / 100, list_append(visited, e.diet_code)
  FROM paths p JOIN entries e ON e.study_seq = p.study_seq AND e.diet_code = p.component
  WHERE NOT list_contains(visited, p.component)
)
SELECT study_seq, diet_code, component AS ingredient, sum(pct) AS share_pct, max(len(visited))::INT AS max_depth
FROM paths p ANTI JOIN (FROM paths WHERE list_contains(visited, component)) USING (study_seq, diet_code)
WHERE NOT EXISTS (FROM entries e WHERE e.study_seq = p.study_seq AND e.diet_code = p.component)
GROUP BY ALL
