-- uses: fct_listings
SELECT listing_url, scrape_date, title, coalesce(
    -- The longer make list.
    [name FOR name IN [
        'Toyota', 'Nissan', 'Mitsubishi', 'Subaru', 'Honda', 'Mazda', 'Isuzu', 'Mercedes', 'BMW',
        'Volkswagen', 'Audi', 'Ford', 'Hyundai', 'Kia', 'Land Rover', 'Range Rover', 'Peugeot', 'Suzuki',
        'Jeep', 'Lexus', 'Volvo', 'Fiat', 'Renault', 'Chevrolet', 'Dodge', 'Porsche', 'Jaguar', 'Mini',
        'Alfa', 'Ssangyong', 'Tata', 'Mahindra', 'BYD', 'Great Wall', 'Changan', 'Lifan', 'JAC', 'Foton',
        'DFSK', 'Haval'
    ] IF contains(lower(title), lower(name))][1],
    array_to_string([
        upper(piece[1]) || lower(piece[2:])
        FOR piece IN regexp_extract_all(
            regexp_extract(title, '[^\s\v\x85\pZ]+'), '[\p{Ll}\p{Lu}\p{Lt}]+|.')
    ], '')
) AS make
FROM fct_listings
WHERE category = 'cars'
