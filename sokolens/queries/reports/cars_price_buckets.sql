-- uses: fct_listings
-- A car's band is one more than the number of band bounds that its price reaches.
SELECT ['Under 200K', '200K – 500K', '500K – 1M', '1M – 2M', '2M – 5M', 'Over 5M'][band] AS price_range,
       count(*) AS listing_count, band::INTEGER AS sort_order
FROM (
    SELECT 1 + len([b FOR b IN [200000, 500000, 1000000, 2000000, 5000000] IF b <= price_kes]) AS band
    FROM fct_listings
    WHERE category = 'cars' AND price_kes IS NOT NULL
)
GROUP BY band
