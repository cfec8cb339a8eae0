-- Each advert's trimmed region text and the city that the place list gives for it, if any.
WITH places AS (
    SELECT ['Nairobi', 'Mombasa', 'Kisumu', 'Nakuru', 'Eldoret', 'Thika', 'Ruiru', 'Kikuyu', 'Machakos',
            'Meru', 'Nyeri', 'Kitale', 'Malindi', 'Garissa', 'Kisii', 'Kakamega', 'Embu', 'Athi River',
            'Ongata Rongai', 'Limuru', 'Ngong'] AS cities,
           ['westlands', 'karen', 'kilimani', 'lavington', 'parklands', 'eastleigh', 'kasarani', 'embakasi',
            'langata', 'south b', 'south c', 'kileleshwa', 'upperhill', 'upper hill', 'cbd',
            'industrial area', 'ruaraka', 'roysambu', 'zimmerman', 'githurai', 'kayole', 'komarock',
            'donholm', 'buruburu', 'umoja', 'pipeline', 'fedha', 'utawala', 'syokimau',
            'kitengela'] AS nairobi,
           ['nyali', 'bamburi', 'shanzu', 'likoni', 'diani', 'mvita', 'kisauni'] AS mombasa,
           advert_row_id, coalesce(nullif(region_name, ''), region_parent_name, '') AS given
    FROM adverts
)
SELECT advert_row_id, regexp_replace(given, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS region,
       coalesce(
           [name FOR name IN cities IF contains(lower(given), lower(name))][1],
           ['Nairobi' FOR name IN nairobi IF contains(lower(given), name)][1],
           CASE WHEN contains(lower(given), 'juja') THEN 'Thika' END,
           ['Mombasa' FOR name IN mombasa IF contains(lower(given), name)][1]
       ) AS city
FROM places
