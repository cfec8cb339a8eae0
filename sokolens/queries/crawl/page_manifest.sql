SELECT DISTINCT run_date, category, page_num::INTEGER AS page_num,
       CASE WHEN page_num = 1 THEN base_url ELSE base_url || '?page=' || page_num END AS url
FROM (
    SELECT *, unnest(range(first_page, first_page + greatest(coalesce(page_count, 3), 3))) AS page_num
    FROM crawl_requests JOIN category_registry USING (category)
)
