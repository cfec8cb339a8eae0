-- uses: fct_listings
SELECT listing_url, scrape_date, title, coalesce(
    -- The longer brand list.
    [replace(name, 'Apple', 'iPhone') FOR name IN [
        'Samsung', 'iPhone', 'Apple', 'Tecno', 'Infinix', 'Itel', 'Huawei', 'Xiaomi', 'Redmi', 'Nokia',
        'Motorola', 'Oppo', 'Vivo', 'Realme', 'OnePlus', 'Google', 'Sony', 'LG', 'HTC', 'Lenovo', 'Alcatel'
    ] IF contains(lower(title), lower(name))][1],
    'Other'
) AS brand
FROM fct_listings
WHERE category = 'phones'
