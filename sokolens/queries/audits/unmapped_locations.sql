-- uses: normalize_locations
SELECT location, sum(n)::BIGINT AS advert_count, count(*) AS spelling_count,
       first(region ORDER BY n DESC, region) AS top_spelling
FROM (
    SELECT location, region, count(*) AS n
    FROM advert_regions JOIN normalize_locations USING (advert_row_id)
    WHERE region <> '' AND city IS NULL
    GROUP BY ALL
)
GROUP BY location
