-- uses: parse_prices
WITH sourced AS (
    SELECT advert_row_id, price_kes AS shown,
           regexp_replace(price_obj.value, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS amount,
           CASE WHEN amount IS NULL THEN 'none'
                WHEN regexp_full_match(amount, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'value'
                ELSE 'view'
           END AS price_source
    FROM adverts JOIN parse_prices USING (advert_row_id)
)
SELECT advert_row_id,
       CASE price_source WHEN 'value' THEN try_cast(amount AS DOUBLE) WHEN 'view' THEN shown END AS price_kes,
       price_source
FROM sourced
