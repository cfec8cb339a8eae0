-- uses: labelled_facts
WITH cells AS (
    SELECT category, date_trunc('week', scrape_date)::DATE AS week_start,
           to_json([location, condition, label])::VARCHAR AS stratum,
           count(*) AS n, avg(ln(price_kes)) AS level
    FROM labelled_facts
    WHERE price_kes >= 200
    GROUP BY ALL
), numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY category ORDER BY week_start) AS week_num FROM cells
), links AS (
    SELECT now.category, now.week_start, sum(now.n)::BIGINT AS listing_count, count(was.n) AS shared_strata,
           coalesce(exp(sum(was.n * (now.level - was.level)) / sum(was.n)), 1) AS link
    FROM numbered now LEFT JOIN numbered was
        ON was.category = now.category AND was.stratum = now.stratum AND was.week_num = now.week_num - 1
    GROUP BY ALL
)
SELECT *, 100 * product(link) OVER (PARTITION BY category ORDER BY week_start) AS price_index FROM links
