-- uses: stage_listings
SELECT * EXCLUDE (bounds),
       CASE WHEN price_kes <= bounds[1] THEN 'budget' WHEN price_kes <= bounds[2] THEN 'mid'
            WHEN price_kes > bounds[2] THEN 'premium' ELSE 'unknown' END AS price_category
FROM (
    -- The inclusive upper bounds of the budget and mid tiers.
    SELECT *, CASE category WHEN 'cars' THEN [500000, 2000000] WHEN 'phones' THEN [10000, 50000]
                            WHEN 'property' THEN [15000, 50000] ELSE [10000, 100000] END AS bounds
    FROM stage_listings
)
