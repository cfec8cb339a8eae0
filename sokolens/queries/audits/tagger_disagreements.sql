-- uses: labelled_facts tag_car_makes_extended tag_phone_brands_extended
SELECT category, label, extended_label, count(*) AS listing_count, count(DISTINCT listing_url) AS url_count,
       min(title) AS example_title
FROM labelled_facts JOIN (
    SELECT listing_url, scrape_date, make AS extended_label FROM tag_car_makes_extended
    UNION ALL SELECT listing_url, scrape_date, brand FROM tag_phone_brands_extended
) USING (listing_url, scrape_date)
WHERE label <> extended_label
GROUP BY ALL
