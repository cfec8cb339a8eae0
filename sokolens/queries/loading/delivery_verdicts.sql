-- uses: typed_raw_listings
WITH counted AS (
    SELECT run_date, run_category, attempt, count(DISTINCT file_id) AS files,
           count(DISTINCT file_id) FILTER (csv_text IS NULL) AS missing_files,
           count(valid) AS records, count(*) FILTER (NOT valid) AS invalid_records,
           missing_files < files AND invalid_records = 0 AS usable
    FROM staging_files LEFT JOIN typed_raw_listings USING (file_id)
    GROUP BY run_date, run_category, attempt
)
SELECT * EXCLUDE (usable),
       CASE WHEN missing_files = files THEN 'missing'
            WHEN NOT usable THEN 'refused'
            WHEN attempt = max(attempt) FILTER (usable) OVER (PARTITION BY run_date, run_category)
                THEN 'loaded'
            ELSE 'superseded'
       END AS status
FROM counted
