WITH days AS (
    SELECT listing_url, scrape_date, count(DISTINCT listing_id) AS ids
    FROM raw_listings
    WHERE regexp_matches(listing_id, '[^\s\v\x85\pZ]')
      AND regexp_matches(title, '[^\s\v\x85\pZ]')
      AND regexp_matches(listing_url, '[^\s\v\x85\pZ]')
    GROUP BY ALL
)
SELECT listing_url, count(*) AS shared_days, (sum(ids) - count(*))::BIGINT AS lost_listings,
       max(ids) AS most_ids_in_a_day, min(scrape_date) AS first_date, max(scrape_date) AS last_date
FROM days
WHERE ids > 1
GROUP BY listing_url
