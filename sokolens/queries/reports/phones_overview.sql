-- uses: fct_listings
SELECT count(*) AS total_listings, round(avg(price_kes)) AS avg_price_kes,
       round(median(price_kes)) AS median_price_kes,
       count(*) FILTER (condition = 'New') AS new_count, count(*) FILTER (condition = 'Used') AS used_count
FROM fct_listings
WHERE category = 'phones'
