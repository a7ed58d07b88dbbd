-- Activity and transactions under their product's current category.
SELECT facts.*, coalesce(p.category, '') AS category
FROM (
    SELECT false AS is_sale, user_id, product_id, activity_ts AS ts, NULL AS revenue
    FROM user_activity
    UNION ALL
    SELECT true, user_id, product_id, transaction_ts, revenue FROM shop_transactions
) facts
LEFT JOIN (${current_products}) p USING (product_id)
