-- uses: labelled_facts
SELECT listing_url, scrape_date, title, label AS make FROM labelled_facts WHERE category = 'cars'
