-- uses: used_phone_prices
SELECT brand, a.location AS location_a, b.location AS location_b,
       a.listing_count AS count_a, b.listing_count AS count_b,
       a.median_price_kes AS median_a, b.median_price_kes AS median_b, median_a / median_b AS price_ratio
FROM used_phone_prices a JOIN used_phone_prices b USING (brand)
WHERE a.location < b.location
