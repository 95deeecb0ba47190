-- uses: listed_tables
SELECT *, count(*) OVER (PARTITION BY pull_id, lower(stem)) > 1 AS collides,
  count(*) OVER (PARTITION BY pull_id, lower(ascii_stem)) > 1 AS ascii_collides
FROM (SELECT *, regexp_replace(stem, '[^A-Za-z0-9._-]', '_', 'g') AS ascii_stem FROM listed_tables)
