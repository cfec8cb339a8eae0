-- uses: fct_listings
SELECT category, location, scrape_date, len(prices) AS day_count, len(week) AS window_count,
       list_avg(week) AS window_avg_kes, list_median(week) AS window_median_kes
FROM (
    SELECT category, location, scrape_date, list(price_kes) AS prices,
           flatten(list(prices) OVER (
               PARTITION BY category, location ORDER BY scrape_date RANGE INTERVAL 6 DAYS PRECEDING
           )) AS week
    FROM fct_listings
    WHERE price_kes >= 200 AND location <> 'Unknown'
    GROUP BY category, location, scrape_date
)
