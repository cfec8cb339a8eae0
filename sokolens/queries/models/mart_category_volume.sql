-- uses: fct_listings
-- Figures are rounded as decimal text, because rounding the double takes some exact halves down.
SELECT category, scrape_date, listing_count, cents[1] AS avg_price_kes, cents[2] AS median_price_kes,
       new_count, used_count, unknown_count,
       (20000 * new_count // nullif(new_count + used_count, 0) + 1) // 2 / 100 AS pct_new
FROM (
    SELECT category, scrape_date, count(*) AS listing_count,
           count(*) FILTER (condition = 'New') AS new_count, count(*) FILTER (condition = 'Used') AS used_count,
           count(*) FILTER (condition = 'N/A') AS unknown_count, [
        coalesce(round(try_cast(figure::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, figure)
        FOR figure IN [avg(price_kes), median(price_kes)]
    ] AS cents
    FROM fct_listings
    GROUP BY category, scrape_date
)
