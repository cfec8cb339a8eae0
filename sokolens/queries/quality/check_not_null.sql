SELECT column_name, row_count, row_count - filled AS failures, row_count = filled AS passed
FROM (
    UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(* EXCLUDE (loaded_at))) FROM raw_listings)
    ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled
)
