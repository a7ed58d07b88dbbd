-- Each product's latest catalog entry.
SELECT * FROM product_catalog
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY product_id)
