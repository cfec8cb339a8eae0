-- uses: mart_cars_by_make
SELECT make, listing_count, round(avg_price_kes) AS avg_price_kes,
       round(median_price_kes) AS median_price_kes, rank
FROM mart_cars_by_make
