-- uses: fct_listings
WITH spans AS (
    SELECT listing_url, price_kes, scrape_date AS first_day, max(scrape_date) OVER url AS last_day, [
        trim(regexp_replace(lower(coalesce(text, '')), '[\s\v\x85\pZ]+', ' ', 'g'))
        FOR text IN [category, location, title, description_snippet]
    ] AS wording
    FROM fct_listings
    WINDOW url AS (PARTITION BY listing_url)
    QUALIFY scrape_date = min(scrape_date) OVER url
)
SELECT later.listing_url, earlier.listing_url AS earlier_url,
       (later.first_day - earlier.last_day)::INTEGER AS gap_days,
       later.price_kes, earlier.price_kes AS earlier_price_kes
FROM spans later JOIN spans earlier USING (wording)
WHERE gap_days BETWEEN 1 AND 14
QUALIFY row_number() OVER (PARTITION BY later.listing_url ORDER BY gap_days, earlier.listing_url) = 1
