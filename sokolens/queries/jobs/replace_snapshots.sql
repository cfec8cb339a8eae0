-- uses: delivery_verdicts
WITH taken AS (SELECT run_date, run_category, attempt FROM delivery_verdicts WHERE status = 'loaded')
SELECT * EXCLUDE (loaded_at)
FROM raw_listings ANTI JOIN taken ON scrape_date = run_date AND category = run_category
UNION ALL
SELECT * EXCLUDE (file_id, valid)
FROM typed_raw_listings
WHERE file_id IN (SELECT file_id FROM staging_files NATURAL JOIN taken)
