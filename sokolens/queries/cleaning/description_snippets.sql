SELECT advert_row_id,
       left(coalesce(nullif(short_description, ''), description, ''), 200) AS description_snippet
FROM adverts
