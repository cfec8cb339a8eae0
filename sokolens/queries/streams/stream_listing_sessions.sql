WITH days AS (
    SELECT listing_url, scrape_date, count(*) AS n,
           scrape_date - lag(scrape_date) OVER (PARTITION BY listing_url ORDER BY scrape_date) AS gap
    FROM raw_listings
    WHERE regexp_matches(listing_url, '[^\s\v\x85\pZ]')
    GROUP BY listing_url, scrape_date
), numbered AS (
    SELECT *, count(*) FILTER (gap > 2) OVER (PARTITION BY listing_url ORDER BY scrape_date) AS stretch
    FROM days
)
SELECT listing_url, min(scrape_date) AS first_seen, max(scrape_date) AS last_seen, count(*) AS days_seen,
       sum(n)::BIGINT AS row_count
FROM numbered
GROUP BY listing_url, stretch
