-- uses: listing_items
SELECT pull_id, name AS share_name,
  (row_number() OVER (PARTITION BY pull_id ORDER BY min((response_id, position))))::INT AS share_no,
    count(*) AS n_listed
FROM listing_items
WHERE request_kind = 'shares' AND name <> ''
GROUP BY pull_id, name
