-- uses: priced_cars
SELECT make, model, location, count(*) AS advert_count, median(price_kes) AS median_price_kes,
       min(price_kes) AS min_price_kes, max(price_kes) AS max_price_kes
FROM priced_cars
WHERE location <> 'Unknown' AND make <> 'Other' AND model <> ''
GROUP BY ALL
