SELECT category, rank, product_id, product_name, total_revenue, price
FROM (${top_products_by_category})
