SELECT advert_row_id,
       CASE [lower(attr.value) FOR attr IN attrs IF lower(attr.value) IN ('new', 'used')][1]
            WHEN 'new' THEN 'New' WHEN 'used' THEN 'Used' ELSE 'N/A'
       END AS condition
FROM adverts
