-- uses: export_marts
WITH required AS (
    SELECT dataset, unnest(names) AS column_name
    FROM (VALUES
        ('fct_listings', ['listing_id', 'title', 'category', 'scrape_date', 'price_category']),
        ('mart_price_by_location', ['category', 'location', 'listing_count']),
        ('mart_category_volume', ['category', 'scrape_date', 'listing_count']),
        ('mart_cars_by_make', ['make', 'listing_count', 'rank'])
    ) models (dataset, names)
), results AS (
    SELECT dataset AS model, column_name, 'not_null' AS check_name, null_count AS failures
    FROM export_marts JOIN required USING (dataset, column_name)
    UNION ALL
    SELECT 'stg_listings', name, 'not_null', value FROM (
        UNPIVOT (
            SELECT count(*) - count(COLUMNS('^(listing_id|title|category|scrape_date|listing_url)$'))
            FROM stage_listings
        ) ON COLUMNS(*)
    )
    UNION ALL
    SELECT unnest(['stg_listings', 'fct_listings']), 'category', 'accepted_values', count(DISTINCT category)
    FROM stage_listings WHERE category NOT IN ('cars', 'phones', 'property')
    UNION ALL
    SELECT 'fct_listings', 'price_category', 'accepted_values', count(DISTINCT price_category)
    FROM fct_listings WHERE price_category NOT IN ('budget', 'mid', 'premium', 'unknown')
    UNION ALL
    SELECT 'mart_cars_by_make', 'rank', 'unique', count(*)
    FROM (SELECT rank FROM mart_cars_by_make GROUP BY rank HAVING count(rank) > 1)
)
SELECT *, failures = 0 AS passed FROM results
