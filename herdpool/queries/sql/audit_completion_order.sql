-- uses: completions
WITH roster AS (SELECT study_seq, lab, agreed_order, completed_on FROM studies LEFT JOIN completions USING (study_seq))
SELECT *, completed_on IS NOT NULL AND EXISTS (
  FROM roster o
  WHERE o.lab = s.lab AND o.agreed_order < s.agreed_order
    AND (o.completed_on IS NULL OR o.completed_on > s.completed_on)
) AS out_of_order
FROM roster s
