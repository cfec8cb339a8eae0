WITH judged AS (
    SELECT listing_url, scrape_date,
           CASE WHEN regexp_matches(listing_id, '[^\s\v\x85\pZ]') IS NOT TRUE THEN 'no_id'
                WHEN regexp_matches(title, '[^\s\v\x85\pZ]') IS NOT TRUE THEN 'no_title'
                WHEN regexp_matches(listing_url, '[^\s\v\x85\pZ]') IS NOT TRUE THEN 'no_url'
           END AS defect,
           row_number() OVER (PARTITION BY listing_url, scrape_date, defect) AS place
    FROM raw_listings
)
SELECT scrape_date, coalesce(defect, if(place = 1, 'kept', 'duplicate')) AS outcome, count(*) AS row_count
FROM judged
GROUP BY ALL
