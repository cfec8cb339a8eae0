-- uses: fct_listings
SELECT price_category, count(*) AS listing_count FROM fct_listings WHERE category = 'cars' GROUP BY ALL
