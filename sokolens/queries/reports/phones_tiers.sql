-- uses: fct_listings
SELECT price_category, count(*) AS listing_count, round(avg(price_kes)) AS avg_price_kes
FROM fct_listings
WHERE category = 'phones'
GROUP BY ALL
