-- uses: page_manifest select_captures explode_adverts
SELECT run_date, plan.category, count(*) AS planned, count(*) FILTER (preference = 1) AS plain,
       count(*) FILTER (preference = 2) AS rendered, count(*) FILTER (preference IN (3, 4)) AS blocked,
       count(*) FILTER (preference IS NULL) AS missing, count(payload) AS with_payload,
       coalesce(sum(found), 0)::BIGINT AS advert_count
FROM page_manifest plan
LEFT JOIN select_captures chosen
    ON scrape_date = run_date AND chosen.category = plan.category AND chosen.page_num = plan.page_num
LEFT JOIN extract_payloads USING (capture_id)
LEFT JOIN (SELECT capture_id, count(*) AS found FROM explode_adverts GROUP BY ALL) USING (capture_id)
GROUP BY ALL
