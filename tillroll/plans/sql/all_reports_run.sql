SELECT 'users' AS report, NULL::VARCHAR AS category, user_id AS subject_id,
       interactions::DOUBLE AS score
FROM (${top_users_distinct_counts})
UNION ALL
SELECT 'conversion', category, product_id, conversion_rate FROM (${product_conversion})
UNION ALL
SELECT 'peak_hour', category, peak_hour, purchases FROM (${peak_purchase_hour})
UNION ALL
SELECT 'top_products', category, product_id, total_revenue FROM (${top_products_by_category})
