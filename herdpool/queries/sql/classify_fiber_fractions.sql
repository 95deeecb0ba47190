SELECT DISTINCT row_id, component, amount, fiber_family, amylase, ash_free, amylase AND ash_free AS is_standard
FROM diet_entries
LEFT JOIN (VALUES
  ('ADF', 'ADF', false, false), ('aADF', 'ADF', true, false), ('ADFom', 'ADF', false, true),
    ('aADFom', 'ADF', true, true),
  ('NDF', 'NDF', false, false), ('aNDF', 'NDF', true, false), ('NDFom', 'NDF', false, true),
    ('aNDFom', 'NDF', true, true)
) assays(component, fiber_family, amylase, ash_free) USING (component)
WHERE sheet = 'DietNutrientComposition'
