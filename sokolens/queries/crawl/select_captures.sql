SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS scrape_date, category, page_num, capture_id, fetch_method,
       CASE WHEN contains(html, 'adverts_list') AND fetch_method = 'http' THEN 1
            WHEN contains(html, 'adverts_list') THEN 2
            WHEN fetch_method = 'http' AND html <> '' THEN 3
            WHEN fetch_method <> 'http' AND html IS NOT NULL THEN 4
       END AS preference
FROM page_captures
WHERE preference IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY scrape_date, category, page_num ORDER BY preference, fetched_at DESC, capture_id DESC
) = 1
