-- uses: labelled_facts
-- Each URL's latest fact.
SELECT * FROM labelled_facts QUALIFY scrape_date = max(scrape_date) OVER (PARTITION BY listing_url)
