-- uses: fct_listings
SELECT count(price_kes) AS total_listings, round(avg(price_kes)) AS avg_price_kes,
       round(median(price_kes)) AS median_price_kes,
       min(price_kes) AS min_price_kes, max(price_kes) AS max_price_kes
FROM fct_listings
WHERE category = 'cars'
