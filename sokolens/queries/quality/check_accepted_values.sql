SELECT column_name, bad_value, count(*) AS row_count,
       min(scrape_date) AS first_date, max(scrape_date) AS last_date
FROM (
    SELECT 'category' AS column_name, category AS bad_value, scrape_date
    FROM raw_listings WHERE category NOT IN ('cars', 'phones', 'property')
    UNION ALL
    SELECT 'condition', condition, scrape_date FROM raw_listings WHERE condition NOT IN ('New', 'Used', 'N/A')
)
GROUP BY ALL
