SELECT capture_id, payload, json_array_length(payload)::INTEGER AS slot_count
FROM (
    SELECT capture_id, [
        script FOR script IN regexp_extract_all(html, '(?is)<!--.*?-->|<script\b[^>]*>(.*?)</script\s*>', 1)
        IF starts_with(script, '[') AND contains(script, 'adverts_list') AND json_valid(script)
    ][1] AS payload
    FROM page_captures
)
WHERE payload IS NOT NULL
