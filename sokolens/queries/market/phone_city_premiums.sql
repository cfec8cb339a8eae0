-- uses: labelled_facts used_phone_prices
SELECT *, median_price_kes / brand_median_kes AS price_ratio
FROM used_phone_prices
JOIN (
    SELECT label AS brand, count(*) AS brand_count, median(price_kes) AS brand_median_kes
    FROM labelled_facts
    WHERE category = 'phones' AND condition = 'Used' AND price_kes >= 200 AND location <> 'Unknown'
    GROUP BY ALL
) USING (brand)
