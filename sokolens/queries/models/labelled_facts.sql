-- uses: fct_listings
-- Facts with the first listed car make or phone brand that their title holds, and the label it gives.
SELECT *, CASE WHEN category NOT IN ('cars', 'phones') THEN 'All'
               WHEN listed_name = 'VW' THEN 'Volkswagen'
               WHEN listed_name = 'Range Rover' THEN 'Land Rover'
               WHEN listed_name = 'Apple' THEN 'iPhone'
               WHEN listed_name = 'Redmi' THEN 'Xiaomi'
               ELSE coalesce(listed_name, 'Other')
          END AS label
FROM (
    SELECT *, [name FOR name IN CASE category
        WHEN 'cars' THEN [
            'Toyota', 'Nissan', 'Mitsubishi', 'Subaru', 'Honda', 'Mazda', 'Isuzu', 'Mercedes', 'BMW',
            'Volkswagen', 'VW', 'Audi', 'Ford', 'Hyundai', 'Kia', 'Land Rover', 'Range Rover', 'Peugeot',
            'Suzuki', 'Jeep', 'Lexus', 'Volvo', 'Renault', 'Fiat', 'Chevrolet', 'Porsche', 'Jaguar', 'Mini',
            'SsangYong', 'Tata', 'Mahindra', 'BYD', 'Haval', 'Great Wall', 'Changan', 'Foton']
        WHEN 'phones' THEN [
            'Samsung', 'iPhone', 'Apple', 'Tecno', 'Infinix', 'Itel', 'Huawei', 'Xiaomi', 'Redmi', 'Nokia',
            'Oppo', 'Vivo', 'Realme', 'Motorola']
    END IF contains(lower(title), lower(name))][1] AS listed_name
    FROM fct_listings
)
