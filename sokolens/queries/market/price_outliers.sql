-- uses: labelled_facts
SELECT listing_url, scrape_date, category, label, price_kes,
       median(price_kes) OVER segment AS group_median_kes,
       CASE WHEN 10 * price_kes < group_median_kes THEN 'low'
            WHEN price_kes > 10 * group_median_kes THEN 'high' END AS direction
FROM labelled_facts
WHERE price_kes IS NOT NULL
WINDOW segment AS (PARTITION BY category, label)
QUALIFY count(*) OVER segment >= 5 AND direction IS NOT NULL
