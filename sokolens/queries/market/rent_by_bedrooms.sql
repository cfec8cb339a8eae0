-- uses: latest_adverts
SELECT location, bedrooms, count(*) AS advert_count, quantile_cont(price_kes, 0.25) AS q1_rent_kes,
       median(price_kes) AS median_rent_kes, quantile_cont(price_kes, 0.75) AS q3_rent_kes
FROM (
    SELECT *, coalesce(
        try_cast(regexp_extract(lower(title), '(?:^|\D)(\d\d?)[ -]?(?:bdrm|bed|br)', 1) AS INTEGER),
        CASE WHEN title ILIKE '%studio%' OR title ILIKE '%bedsitter%' THEN 0 END
    ) AS bedrooms
    FROM latest_adverts
    WHERE category = 'property' AND price_kes >= 200 AND location <> 'Unknown'
)
WHERE bedrooms IS NOT NULL
GROUP BY ALL
