-- uses: fct_listings
WITH priced AS (SELECT * FROM fct_listings WHERE price_kes >= 200)
SELECT now.listing_url, now.scrape_date, now.category, now.price_kes, was.scrape_date AS previous_date,
       was.price_kes AS previous_price_kes, 100 * (was.price_kes - now.price_kes) / was.price_kes AS drop_pct
FROM priced now ASOF JOIN priced was
    ON now.listing_url = was.listing_url AND now.scrape_date > was.scrape_date
WHERE 10 * now.price_kes <= 9 * was.price_kes
