-- uses: labelled_facts
SELECT label AS brand, count(*) AS listing_count, round(min(price_kes)) AS min_price_kes,
       round(median(price_kes)) AS median_price_kes, round(max(price_kes)) AS max_price_kes
FROM labelled_facts
WHERE category = 'phones' AND price_kes IS NOT NULL
GROUP BY ALL
