-- uses: replace_snapshots
WITH runs AS (
    SELECT run_date, unnest((SELECT list(category) FROM category_registry)) AS category
    FROM (SELECT DISTINCT run_date FROM staging_files)
), counted AS (
    SELECT runs.run_date, runs.category, count(loaded.scrape_date) AS loaded_rows,
           bool_and(taken.attempt IS NULL) AS skipped
    FROM runs
    LEFT JOIN delivery_verdicts taken
        ON taken.status = 'loaded' AND taken.run_date = runs.run_date AND taken.run_category = runs.category
    LEFT JOIN replace_snapshots loaded
        ON loaded.scrape_date = taken.run_date AND loaded.category = taken.run_category
    GROUP BY runs.run_date, runs.category
)
SELECT * FROM counted
UNION ALL
SELECT run_date, 'total', sum(loaded_rows)::BIGINT, bool_and(skipped) FROM counted GROUP BY run_date
