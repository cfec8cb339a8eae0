-- uses: fct_listings
SELECT category, price_category, count(*) AS count FROM fct_listings WHERE price_kes IS NOT NULL GROUP BY ALL
