SELECT study_seq, diet_code, count(DISTINCT p.row_id) AS n_periods,
  CASE WHEN count(sheet) = 0 THEN 'undescribed' WHEN bool_and(sheet = 'DietNutrientComposition') THEN 'no_recipe'
    WHEN bool_and(sheet <> 'DietNutrientComposition') THEN 'no_nutrients' ELSE 'ok' END AS finding
FROM trial_periods p LEFT JOIN diet_entries USING (study_seq, diet_code)
WHERE diet_code IS NOT NULL
GROUP BY ALL
