WITH steps AS (
    SELECT DISTINCT user_id, product_id, activity_type AS type, activity_ts AS ts
    FROM user_activity
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
), browses AS (
    SELECT * FROM steps WHERE type = 'Browse'
), carts AS (
    SELECT * FROM steps s
    SEMI JOIN browses b ON b.user_id = s.user_id AND b.product_id = s.product_id AND b.ts <= s.ts
    WHERE type = 'AddToCart'
), purchases AS (
    SELECT * FROM steps s
    SEMI JOIN carts c ON c.user_id = s.user_id AND c.product_id = s.product_id AND c.ts <= s.ts
    WHERE type = 'Purchase'
)
SELECT product_id, count(DISTINCT user_id) AS browsed,
       count(DISTINCT user_id) FILTER (type = 'AddToCart') AS carted,
       count(DISTINCT user_id) FILTER (type = 'Purchase') AS purchased,
       purchased / browsed AS funnel_rate
FROM (FROM browses UNION ALL FROM carts UNION ALL FROM purchases)
GROUP BY product_id
