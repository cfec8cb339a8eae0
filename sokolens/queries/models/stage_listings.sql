SELECT *
FROM (
    SELECT listing_id, regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS title,
           CASE WHEN isfinite(price_kes) THEN price_kes END AS price_kes,
           location, lower(category) AS category,
           CASE lower(regexp_replace(condition, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'))
                WHEN 'new' THEN 'New' WHEN 'used' THEN 'Used' ELSE 'N/A'
           END AS condition,
           listing_url, description_snippet, scraped_at, scrape_date
    FROM raw_listings
    WHERE regexp_matches(listing_id, '[^\s\v\x85\pZ]')
      AND regexp_matches(title, '[^\s\v\x85\pZ]')
      AND regexp_matches(listing_url, '[^\s\v\x85\pZ]')
)
QUALIFY row_number() OVER (
    PARTITION BY listing_url, scrape_date
    ORDER BY scraped_at DESC NULLS LAST, listing_id, title, price_kes NULLS LAST, location NULLS LAST,
             category, condition, description_snippet NULLS LAST
) = 1
