WITH sales AS MATERIALIZED (
    SELECT row_number() OVER () AS sale, user_id, product_id AS bought, transaction_ts, revenue
    FROM shop_transactions
    WHERE revenue > 0
), touches AS (
    SELECT DISTINCT sale, bought, revenue, a.product_id
    FROM sales s
    LEFT JOIN user_activity a
        ON a.user_id = s.user_id AND activity_type = 'Browse' AND a.product_id IS NOT NULL
        AND activity_ts BETWEEN transaction_ts - INTERVAL 168 HOUR AND transaction_ts
), shares AS (
    SELECT *, revenue / count(*) OVER (PARTITION BY sale) AS share FROM touches
)
SELECT product_id, count(*) AS sales, sum(share) AS attributed_revenue,
       coalesce(sum(share) FILTER (bought <> product_id), 0) AS assisted_revenue
FROM shares
GROUP BY product_id
