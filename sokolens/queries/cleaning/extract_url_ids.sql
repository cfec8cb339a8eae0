-- uses: canonicalize_urls
SELECT advert_row_id,
       CASE WHEN hex <> '' THEN hex WHEN length(segment) > 3 THEN segment END AS url_id,
       CASE WHEN hex <> '' THEN 'hex' WHEN length(segment) > 3 THEN 'segment' ELSE 'none' END AS id_kind
FROM (
    SELECT advert_row_id, regexp_extract(lower(listing_url), '[0-9a-f]{8,}(-[0-9a-f]{4,})*') AS hex,
           split_part(rtrim(listing_url, '/'), '/', -1) AS segment
    FROM canonicalize_urls
)
