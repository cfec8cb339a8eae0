-- uses: extract_url_ids
SELECT advert_row_id,
       CASE WHEN guid <> '' THEN 'guid' WHEN slug <> '' THEN 'slug' WHEN url_id <> '' THEN 'url'
            ELSE 'generated' END AS id_source,
       coalesce(nullif(guid, ''), nullif(slug, ''), url_id) AS natural_id,
       coalesce(natural_id, 'generated-' || md5(advert_row_id::VARCHAR)) AS listing_id
FROM adverts JOIN extract_url_ids USING (advert_row_id)
