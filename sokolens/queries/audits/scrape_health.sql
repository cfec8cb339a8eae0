-- uses: fct_listings
WITH calendar AS (
    SELECT category, unnest((
        SELECT generate_series(min(scrape_date), max(scrape_date), INTERVAL 1 DAY) FROM fct_listings
    ))::DATE AS scrape_date
    FROM category_registry
), volumes AS (
    SELECT category, scrape_date, count(listing_url) AS listing_count
    FROM calendar LEFT JOIN fct_listings USING (category, scrape_date)
    GROUP BY ALL
)
SELECT *, median(listing_count) OVER (
           PARTITION BY category ORDER BY scrape_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
       ) AS baseline,
       CASE WHEN listing_count = 0 THEN 'missing' WHEN 2 * listing_count < baseline THEN 'low'
            ELSE 'ok' END AS status
FROM volumes
