WITH RECURSIVE responses AS (
  SELECT response_id, page_token, min(response_id) OVER listing AS listing_id, count(*) OVER listing AS n_responses,
    CASE WHEN json_valid(body) THEN body END AS document,
    coalesce(json_type(document) = 'OBJECT', false) AS readable,
      nullif(document ->> '$.nextPageToken', '') AS next_token
  FROM share_responses
  WHERE request_kind IN ('shares', 'all-tables')
  WINDOW listing AS (PARTITION BY pull_id, request_kind, share_name)
), pages AS (
  FROM responses QUALIFY row_number() OVER (PARTITION BY listing_id, page_token ORDER BY response_id) = 1
), walk AS (
  FROM pages WHERE page_token IS NULL
  UNION
  SELECT p.* FROM walk w JOIN pages p ON p.listing_id = w.listing_id AND p.page_token = w.next_token
), steps AS (
  SELECT listing_id, response_id,
    CASE WHEN NOT readable THEN 'unreadable' WHEN next_token IS NULL THEN 'complete'
      WHEN NOT EXISTS (FROM pages p WHERE p.listing_id = w.listing_id AND p.page_token = w.next_token) THEN 'broken'
    END AS ending
  FROM walk w
)
SELECT listing_id, coalesce(max(ending), if(count(response_id) = 0, 'no_start', 'loop')) AS outcome,
  count(response_id) AS n_pages, n_responses - n_pages AS n_unreached
FROM (SELECT DISTINCT listing_id, n_responses FROM responses) LEFT JOIN steps USING (listing_id)
GROUP BY listing_id, n_responses
