-- uses: assign_listing_ids resolve_prices normalize_locations extract_conditions description_snippets
SELECT advert_row_id, listing_id,
       regexp_replace(title, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS title,
       price_kes, location, category, condition, listing_url, description_snippet,
       replace(strftime(fetched_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')
           AS scraped_at,
       (fetched_at AT TIME ZONE 'UTC')::DATE AS scrape_date
FROM adverts
JOIN assign_listing_ids USING (advert_row_id)
JOIN resolve_prices USING (advert_row_id)
JOIN normalize_locations USING (advert_row_id)
JOIN extract_conditions USING (advert_row_id)
JOIN canonicalize_urls USING (advert_row_id)
JOIN description_snippets USING (advert_row_id)
WHERE regexp_matches(title, '[^\s\v\x85\pZ]')
