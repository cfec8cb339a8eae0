-- uses: fct_listings
SELECT listing_url, listing_id, title, category, location, price_kes,
       first_value(price_kes) OVER (url ORDER BY scrape_date) AS first_price_kes,
       min(scrape_date) OVER url AS first_seen, scrape_date AS last_seen, count(*) OVER url AS days_seen,
       scrape_date = max(scrape_date) OVER () AS active
FROM fct_listings
WINDOW url AS (PARTITION BY listing_url)
QUALIFY scrape_date = max(scrape_date) OVER url
