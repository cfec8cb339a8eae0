-- uses: fct_listings
WITH spans AS (
    SELECT arg_min(category, scrape_date) AS category, arg_min(price_category, scrape_date) AS price_category,
           (max(scrape_date) - min(scrape_date) + 1)::INTEGER AS days_listed,
           (SELECT max(scrape_date) FROM fct_listings) - max(scrape_date) > 3 AS ended
    FROM fct_listings
    GROUP BY listing_url
), steps AS (
    SELECT category, price_category, days_listed,
           (sum(count(*)) OVER (PARTITION BY category, price_category ORDER BY days_listed DESC))::BIGINT
               AS at_risk,
           count(*) FILTER (ended) AS ended_count, count(*) FILTER (NOT ended) AS open_count
    FROM spans
    GROUP BY category, price_category, days_listed
)
SELECT *, product(1 - ended_count / at_risk)
          OVER (PARTITION BY category, price_category ORDER BY days_listed) AS survival
FROM steps
