-- uses: fct_listings
-- Figures are rounded as decimal text, because rounding the double takes some exact halves down.
SELECT category, location, listing_count, cents[1] AS avg_price_kes, cents[2] AS median_price_kes,
       cents[3] AS min_price_kes, cents[4] AS max_price_kes
FROM (
    SELECT category, location, count(price_kes) AS listing_count, [
        coalesce(round(try_cast(figure::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, figure)
        FOR figure IN [avg(price_kes), median(price_kes), min(price_kes), max(price_kes)]
    ] AS cents
    FROM fct_listings
    WHERE location <> 'Unknown'
    GROUP BY category, location
)
WHERE listing_count >= 5
