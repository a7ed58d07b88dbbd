WITH sold AS (
    SELECT product_id, count(*) AS sales, sum(revenue) AS revenue
    FROM shop_transactions
    WHERE revenue IS NOT NULL
    GROUP BY product_id
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id)::INT AS rank,
       product_id, product_name, price::DOUBLE AS price, revenue::DOUBLE AS total_revenue,
       revenue::DOUBLE / sales AS avg_revenue,
       coalesce(revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY category), 0)::DOUBLE, 0)
           AS revenue_share
FROM sold JOIN (${current_products}) USING (product_id)
QUALIFY rank <= 3
