SELECT product_id, entry_id, product_name, category, price::DOUBLE AS price,
       min(file_date) OVER (PARTITION BY product_id) AS first_file_date
FROM product_catalog
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id)
