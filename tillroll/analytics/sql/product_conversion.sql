WITH seen AS (
    SELECT product_id, count(*) AS n FROM user_activity GROUP BY product_id
), sold AS (
    SELECT product_id, max(category) AS category, count(*) AS n, sum(revenue) AS revenue
    FROM shop_transactions
    GROUP BY product_id
)
SELECT coalesce(seen.product_id, sold.product_id) AS product_id,
       coalesce(category, '') AS category, coalesce(seen.n, 0) AS interactions,
       coalesce(sold.n, 0) AS sales, coalesce(sold.n / seen.n, 0) AS conversion_rate,
       coalesce(revenue, 0)::DOUBLE AS total_revenue
FROM seen FULL JOIN sold ON seen.product_id IS NOT DISTINCT FROM sold.product_id
