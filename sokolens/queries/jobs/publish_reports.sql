-- uses: category_summary daily_volume total_stats price_tiers
-- uses: cars_overview cars_price_buckets top_makes cars_by_city cars_price_tiers
-- uses: phones_overview brand_prices condition_breakdown phones_by_city phones_tiers
SELECT report, page, row_count, coalesce(listings, 0)::BIGINT AS listings_covered
FROM (
    SELECT 'category_summary', 'overview', count(*), sum(listing_count) FROM category_summary
    UNION ALL SELECT 'daily_volume', 'overview', count(*), sum(listing_count) FROM daily_volume
    UNION ALL SELECT 'total_stats', 'overview', count(*), sum(total_listings) FROM total_stats
    UNION ALL SELECT 'price_tiers', 'overview', count(*), sum(count) FROM price_tiers
    UNION ALL SELECT 'cars_overview', 'cars', count(*), sum(total_listings) FROM cars_overview
    UNION ALL SELECT 'cars_price_buckets', 'cars', count(*), sum(listing_count) FROM cars_price_buckets
    UNION ALL SELECT 'top_makes', 'cars', count(*), sum(listing_count) FROM top_makes
    UNION ALL SELECT 'cars_by_city', 'cars', count(*), sum(listing_count) FROM cars_by_city
    UNION ALL SELECT 'cars_price_tiers', 'cars', count(*), sum(listing_count) FROM cars_price_tiers
    UNION ALL SELECT 'phones_overview', 'phones', count(*), sum(total_listings) FROM phones_overview
    UNION ALL SELECT 'brand_prices', 'phones', count(*), sum(listing_count) FROM brand_prices
    UNION ALL SELECT 'condition_breakdown', 'phones', count(*), sum(listing_count) FROM condition_breakdown
    UNION ALL SELECT 'phones_by_city', 'phones', count(*), sum(listing_count) FROM phones_by_city
    UNION ALL SELECT 'phones_tiers', 'phones', count(*), sum(listing_count) FROM phones_tiers
) sizes (report, page, row_count, listings)
