-- uses: fct_listings
WITH snapshots AS (
    SELECT category, scrape_date, list(listing_url) AS urls,
           count(*) FILTER (scrape_date = first_day) AS new_count
    FROM (SELECT *, min(scrape_date) OVER (PARTITION BY category, listing_url) AS first_day FROM fct_listings)
    GROUP BY ALL
)
SELECT category, scrape_date, lag(scrape_date) OVER history AS previous_date, len(urls) AS listing_count,
       new_count, len(list_intersect(urls, lag(urls, 1, []) OVER history)) AS kept_count,
       listing_count - new_count - kept_count AS returned_count,
       len(lag(urls, 1, []) OVER history) - kept_count AS gone_count
FROM snapshots
WINDOW history AS (PARTITION BY category ORDER BY scrape_date)
