-- uses: mart_price_by_location
SELECT location, listing_count, round(median_price_kes) AS median_price_kes
FROM mart_price_by_location
WHERE category = 'phones'
QUALIFY row_number() OVER (ORDER BY listing_count DESC, location) <= 10
