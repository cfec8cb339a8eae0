-- uses: labelled_facts
SELECT category, word, count(*) AS title_count, untagged_count
FROM (
    SELECT category, count(*) OVER (PARTITION BY category) AS untagged_count,
           unnest(list_distinct(regexp_extract_all(lower(title), '[\pL\p{Nd}]+'))) AS word
    FROM labelled_facts
    WHERE label = 'Other'
)
GROUP BY ALL
HAVING 50 * title_count >= untagged_count
