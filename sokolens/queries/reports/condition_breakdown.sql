-- uses: fct_listings
WITH known AS (SELECT condition FROM fct_listings WHERE category = 'phones' AND condition <> 'N/A')
SELECT condition, count(*) AS listing_count, (2000 * count(*) // (SELECT count(*) FROM known) + 1) // 2 / 10 AS pct
FROM known
GROUP BY condition
