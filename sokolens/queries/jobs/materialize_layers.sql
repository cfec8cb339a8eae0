-- uses: mart_cars_by_make mart_category_volume mart_price_by_location
SELECT model, count(listings) AS row_count, coalesce(sum(listings), 0)::BIGINT AS listings_covered
FROM (
    SELECT 'stg_listings' AS model, 1 AS listings FROM stage_listings
    UNION ALL SELECT 'fct_listings', 1 FROM fct_listings
    UNION ALL SELECT 'mart_cars_by_make', listing_count FROM mart_cars_by_make
    UNION ALL SELECT 'mart_category_volume', listing_count FROM mart_category_volume
    UNION ALL SELECT 'mart_price_by_location', listing_count FROM mart_price_by_location
    UNION ALL SELECT unnest(['stg_listings', 'fct_listings', 'mart_cars_by_make', 'mart_category_volume',
                             'mart_price_by_location']), NULL
)
GROUP BY model
