-- uses: latest_adverts
-- Car adverts with a real price, and the make, model and model year in their titles.
SELECT listing_url, location, scrape_date, price_kes, label AS make,
       lower(title)[instr(lower(title), lower(listed_name)) + length(listed_name) - 1:]
           .regexp_split_to_array('[\s\v\x85\pZ]+')[2]
           .regexp_replace('[^\pL\p{Nd}]', '', 'g') AS model,
       [
           try_cast(word AS INTEGER) FOR word IN regexp_extract_all(title, '[\pL\p{Nd}]+')
           IF regexp_full_match(word, '\d{4}') AND word BETWEEN '1980' AND '2029'
       ][1] AS model_year
FROM latest_adverts
WHERE category = 'cars' AND price_kes >= 200
