WITH daily AS (
    SELECT * FROM product_catalog
    QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id, file_date)
), changes AS (
    SELECT * FROM daily
    WINDOW by_day AS (PARTITION BY product_id ORDER BY file_date)
    QUALIFY row_number() OVER by_day = 1
         OR product_name IS DISTINCT FROM lag(product_name) OVER by_day
         OR category IS DISTINCT FROM lag(category) OVER by_day
         OR price IS DISTINCT FROM lag(price) OVER by_day
)
SELECT product_id, (row_number() OVER by_version)::INT AS version_no, product_name, category,
       price::DOUBLE AS price, file_date AS valid_from, lead(file_date) OVER by_version AS valid_to
FROM changes
WINDOW by_version AS (PARTITION BY product_id ORDER BY file_date)
