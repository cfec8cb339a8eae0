SELECT advert_row_id,
       CASE WHEN starts_with(url, '/') THEN 'https://market.example' || split_part(url, '?', 1)
            WHEN starts_with(url, 'http') THEN split_part(url, '?', 1)
            ELSE ''
       END AS listing_url
FROM adverts
