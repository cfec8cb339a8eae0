SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, category, count(*) AS captures,
       count(*) FILTER (coalesce(html, '') = '') AS failed,
       count(*) FILTER (html <> '' AND NOT contains(html, 'adverts_list')) AS blocked,
       count(*) FILTER (fetch_method <> 'http') AS rendered, failed + blocked > captures / 2 AS alert
FROM page_captures
GROUP BY window_start, category
