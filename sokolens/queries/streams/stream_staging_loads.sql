-- uses: replace_snapshots
SELECT scrape_date, category, count(*) AS row_count, count(price_kes) AS priced_count,
       count(DISTINCT listing_id) AS id_count
FROM replace_snapshots
GROUP BY ALL
