-- uses: adverts_to_listings
SELECT advert_row_id, scrape_date, listing.category, listing_id, page_num, slot, listing.title, price_kes,
       count(*) OVER sightings AS times_seen
FROM adverts_to_listings listing JOIN adverts USING (advert_row_id)
WINDOW sightings AS (PARTITION BY scrape_date, listing.category, listing_id)
QUALIFY row_number() OVER (sightings ORDER BY page_num, slot, advert_row_id) = 1
