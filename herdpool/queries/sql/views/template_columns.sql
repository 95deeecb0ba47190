SELECT sheet, unnest(names) AS column_name, unnest(kinds) AS kind
FROM (VALUES
  ('BodyWeight', ['animalid', 'date', 'weightkg'], ['id', 'date', 'number']),
  ('Digestibility', ['animalid', 'date', 'nutrient', 'method', 'percent'], ['id', 'date', 'text', 'text', 'number']),
  ('GreenFeedSettings', ['deviceid', 'date', 'parameter', 'setting'], ['text', 'date', 'text', 'text']),
  ('GreenFeedDataFileReference', ['deviceid', 'filename'], ['text', 'text']),
  ('RespirationChamberSettings', ['deviceid', 'date', 'parameter', 'setting'], ['text', 'date', 'text', 'text'])
) t(sheet, names, kinds)
