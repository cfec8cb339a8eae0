-- uses: fct_listings
WITH days AS (
    SELECT listing_url, scrape_date, price_kes,
           row_number() OVER (PARTITION BY listing_url ORDER BY scrape_date)
           - row_number() OVER (PARTITION BY listing_url, price_kes ORDER BY scrape_date) AS island
    FROM fct_listings
), periods AS (
    SELECT listing_url, price_kes, min(scrape_date) AS valid_from, max(scrape_date) AS last_seen,
           count(*) AS days_seen
    FROM days
    GROUP BY listing_url, price_kes, island
)
SELECT listing_url, (row_number() OVER history)::INTEGER AS version, price_kes,
       lag(price_kes) OVER history AS previous_price_kes, valid_from,
       lead(valid_from) OVER history AS valid_to, last_seen, days_seen
FROM periods
WINDOW history AS (PARTITION BY listing_url ORDER BY valid_from)
