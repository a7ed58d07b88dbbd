SELECT 'action' AS source, product_id, activity_type, NULL::VARCHAR AS category,
       NULL::INT AS quantity, NULL::DOUBLE AS revenue
FROM user_activity
UNION ALL
SELECT 'sale', product_id, NULL, category, quantity, revenue::DOUBLE FROM shop_transactions
