-- uses: fct_listings
SELECT * FROM fct_listings
