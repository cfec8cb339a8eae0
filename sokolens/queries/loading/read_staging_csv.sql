WITH lines AS (
    SELECT file_id, unnest(regexp_extract_all(csv_text, '(?:"[^"]*"|[^"\r\n])+')[2:]) AS line
    FROM staging_files
), records AS (
    SELECT file_id, [
        nullif(CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(',' || line, ',((?:"[^"]*")+|[^,]*)', 1)
    ] AS f
    FROM lines
)
SELECT file_id, f[1] AS listing_id, f[2] AS title, f[3] AS price_kes, f[4] AS location, f[5] AS category,
       f[6] AS condition, f[7] AS listing_url, f[8] AS description_snippet, f[9] AS scraped_at,
       f[10] AS scrape_date
FROM records
