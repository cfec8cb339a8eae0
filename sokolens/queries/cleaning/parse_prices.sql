WITH shown AS (
    SELECT advert_row_id, lower(regexp_replace(price_obj.view, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')) AS text
    FROM adverts
), unmarked AS (
    SELECT *, text.regexp_replace('ksh\.?[\s\v\x85\pZ]*', '', 'g')
                  .regexp_replace('ks\.?[\s\v\x85\pZ]*', '', 'g')
                  .regexp_replace('kes\.?[\s\v\x85\pZ]*', '', 'g')
                  .split_part('/', 1).split_part('-', 1).replace(',', '') AS amount
    FROM shown
)
SELECT advert_row_id,
       CASE WHEN regexp_matches(text, 'negotiable|neg\.|contact|call|n/a|free offer') THEN NULL
            WHEN text = 'free' THEN 0
            ELSE try_cast(regexp_extract(amount, '\d+(\.\d+)?') AS DOUBLE)
       END AS price_kes
FROM unmarked
