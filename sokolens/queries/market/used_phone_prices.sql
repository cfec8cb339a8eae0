-- uses: labelled_facts
SELECT label AS brand, location, count(*) AS listing_count, median(price_kes) AS median_price_kes
FROM labelled_facts
WHERE category = 'phones' AND condition = 'Used' AND price_kes >= 200 AND location <> 'Unknown'
GROUP BY ALL
HAVING count(*) >= 5
