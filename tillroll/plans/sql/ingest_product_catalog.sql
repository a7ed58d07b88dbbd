SELECT f[1] AS product_id, f[2] AS product_name, f[3] AS category, price::DOUBLE AS price
FROM (${catalog_entries})
WHERE price IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY f[1])
