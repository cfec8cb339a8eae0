-- uses: mart_category_volume
SELECT strftime(scrape_date, '%Y-%m-%d') AS scrape_date, category, listing_count
FROM mart_category_volume
QUALIFY row_number() OVER (ORDER BY scrape_date DESC, category) <= 30
