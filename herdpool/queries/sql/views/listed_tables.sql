-- uses: listing_items
SELECT DISTINCT pull_id, share_name, schema_name, name AS table_name,
  regexp_replace(share_name || '__' || schema_name || '__' || name, '[^\pL\pN._-]', '_', 'g') AS stem
FROM listing_items
WHERE request_kind = 'all-tables' AND stem IS NOT NULL
