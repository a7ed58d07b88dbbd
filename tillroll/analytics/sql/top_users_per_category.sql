WITH facts AS (
    SELECT false AS is_sale, user_id, product_id, NULL AS revenue FROM user_activity
    UNION ALL
    SELECT true, user_id, product_id, revenue FROM shop_transactions
), users AS (
    SELECT category, user_id, count(*) FILTER (NOT is_sale) AS interactions,
           count(*) FILTER (is_sale) AS sales, coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
    FROM facts JOIN (${current_products}) USING (product_id)
    WHERE user_id IS NOT NULL
    GROUP BY category, user_id
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY interactions DESC, user_id)::INT AS rank,
       user_id, interactions, sales, total_revenue
FROM users
WHERE interactions > 0
QUALIFY rank <= 10
