-- uses: read_staging_csv
SELECT *, category IS NOT NULL AND scrape_date IS NOT NULL AS valid
FROM (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(price_kes, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(price_kes AS DOUBLE) END AS price_kes,
        CASE WHEN regexp_full_match(scrape_date, ' *\d{4}-\d{2}-\d{2} *')
             THEN try_cast(scrape_date AS DATE) END AS scrape_date
    )
    FROM read_staging_csv
    WHERE title IS NOT NULL
)
