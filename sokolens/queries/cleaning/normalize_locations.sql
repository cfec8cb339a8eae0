-- uses: advert_regions
SELECT advert_row_id,
       CASE WHEN region = '' THEN 'Unknown'
            ELSE coalesce(city, array_to_string([
                upper(piece[1]) || lower(piece[2:])
                FOR piece IN regexp_extract_all(place, '(?s)[\p{Ll}\p{Lu}\p{Lt}]+|.')
            ], ''), '')
       END AS location
FROM (
    SELECT *, regexp_replace(split_part(region, ',', 1), '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS place
    FROM advert_regions
)
