-- uses: fct_listings
SELECT count(*) AS total_listings, count(DISTINCT category) AS categories, count(DISTINCT location) AS cities,
       strftime(max(scrape_date), '%Y-%m-%d') AS latest_scrape_date,
       strftime(min(scrape_date), '%Y-%m-%d') AS first_scrape_date
FROM fct_listings
