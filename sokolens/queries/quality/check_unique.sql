-- uses: mart_cars_by_make
WITH key_sizes AS (
    SELECT 'raw_url_day' AS check_name, count(listing_url) AS n
    FROM raw_listings GROUP BY listing_url, scrape_date
    UNION ALL
    SELECT 'raw_id_run', count(listing_id) FROM raw_listings GROUP BY listing_id, category, scrape_date
    UNION ALL SELECT 'fact_url_day', count(*) FROM fct_listings GROUP BY listing_url, scrape_date
    UNION ALL SELECT 'fact_id', count(*) FROM fct_listings GROUP BY listing_id
    UNION ALL SELECT 'make_rank', count(*) FROM mart_cars_by_make GROUP BY rank
    UNION ALL SELECT unnest(['raw_url_day', 'raw_id_run', 'fact_url_day', 'fact_id', 'make_rank']), 0
)
SELECT check_name, count(*) FILTER (n > 1) AS failures, sum(greatest(n - 1, 0))::BIGINT AS surplus_rows,
       failures = 0 AS passed
FROM key_sizes
GROUP BY check_name
