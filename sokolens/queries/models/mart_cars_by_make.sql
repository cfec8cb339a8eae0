-- uses: labelled_facts
-- Figures are rounded as decimal text, because rounding the double takes some exact halves down.
SELECT make, listing_count, cents[1] AS avg_price_kes, cents[2] AS median_price_kes,
       cents[3] AS min_price_kes, cents[4] AS max_price_kes, latest_scrape_date,
       row_number() OVER (ORDER BY listing_count DESC, make) AS rank
FROM (
    SELECT label AS make, count(*) AS listing_count, max(scrape_date) AS latest_scrape_date, [
        coalesce(round(try_cast(figure::VARCHAR AS DECIMAL(38, 18)), 2)::VARCHAR::DOUBLE, figure)
        FOR figure IN [avg(price_kes), median(price_kes), min(price_kes), max(price_kes)]
    ] AS cents
    FROM labelled_facts
    WHERE category = 'cars'
    GROUP BY label
)
QUALIFY rank <= 20
