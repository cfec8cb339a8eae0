-- uses: fct_listings
SELECT category, count(*) AS listing_count, round(avg(price_kes)) AS avg_price_kes,
       round(median(price_kes)) AS median_price_kes, strftime(max(scrape_date), '%Y-%m-%d') AS latest_scrape
FROM fct_listings
GROUP BY ALL
