-- uses: extract_payloads
SELECT capture_id, slot::INTEGER AS slot,
       (row_number() OVER (PARTITION BY capture_id ORDER BY slot))::INTEGER AS advert_num,
       len(list_distinct(json_keys(element)))::INTEGER AS field_count
FROM (
    SELECT capture_id, unnest(range(slot_count)) AS slot, unnest(json_extract(payload, '$[*]')) AS element
    FROM extract_payloads
)
WHERE json_type(element) = 'OBJECT' AND list_has_all(json_keys(element), ['guid', 'title'])
