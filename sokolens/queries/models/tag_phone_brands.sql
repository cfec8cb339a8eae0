-- uses: labelled_facts
SELECT listing_url, scrape_date, title, label AS brand FROM labelled_facts WHERE category = 'phones'
