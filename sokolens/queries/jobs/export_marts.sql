-- uses: mart_cars_by_make mart_category_volume mart_price_by_location
WITH counted AS (
    SELECT 'fct_listings' AS dataset, count(*) AS n, count(COLUMNS(*)) FROM fct_listings
    UNION ALL BY NAME
    SELECT 'mart_cars_by_make' AS dataset, count(*) AS n, count(COLUMNS(*)) FROM mart_cars_by_make
    UNION ALL BY NAME
    SELECT 'mart_category_volume' AS dataset, count(*) AS n, count(COLUMNS(*)) FROM mart_category_volume
    UNION ALL BY NAME
    SELECT 'mart_price_by_location' AS dataset, count(*) AS n, count(COLUMNS(*)) FROM mart_price_by_location
)
SELECT dataset, column_name, n AS row_count, n - filled AS null_count
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE (dataset, n)) INTO NAME column_name VALUE filled)
