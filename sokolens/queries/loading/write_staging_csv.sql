SELECT nullif(listing_id, '') AS listing_id, nullif(title, '') AS title, price_kes,
       nullif(location, '') AS location, nullif(category, '') AS category,
       nullif(condition, '') AS condition, nullif(listing_url, '') AS listing_url,
       nullif(description_snippet, '') AS description_snippet, nullif(scraped_at, '') AS scraped_at,
       scrape_date
FROM raw_listings
WHERE category IN (SELECT category FROM category_registry)
