-- uses: priced_cars
SELECT listing_url, make, model, model_year, price_kes, len(peers) AS peer_count,
       len([peer FOR peer IN peers IF peer < price_kes]) AS cheaper_count,
       list_median(peers) AS peer_median_kes, price_kes / peer_median_kes AS price_ratio
FROM (
    SELECT *, list(price_kes) OVER (
        PARTITION BY make, model ORDER BY model_year RANGE BETWEEN 1 PRECEDING AND 1 FOLLOWING
    ) AS peers
    FROM priced_cars
    WHERE make <> 'Other' AND model <> '' AND model_year IS NOT NULL
)
