-- uses: dedupe_first_seen
WITH homes AS (
    SELECT location, price_kes, lower(split_part(region_name, ',', 1)) AS place,
           regexp_replace(place, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS estate
    FROM dedupe_first_seen kept
    JOIN adverts USING (advert_row_id)
    JOIN normalize_locations USING (advert_row_id)
    WHERE kept.category = 'property' AND price_kes >= 200 AND location <> 'Unknown' AND estate <> ''
), estates AS (
    SELECT location, estate, count(*) AS listing_count, median(price_kes) AS median_rent_kes
    FROM homes GROUP BY ALL
), cities AS (
    SELECT location, median(price_kes) AS city_median_kes FROM homes GROUP BY ALL
)
SELECT *, median_rent_kes / city_median_kes AS premium_ratio,
       rank() OVER (PARTITION BY location ORDER BY median_rent_kes DESC) AS estate_rank
FROM estates JOIN cities USING (location)
