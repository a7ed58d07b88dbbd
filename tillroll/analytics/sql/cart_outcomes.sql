SELECT user_id, product_id, activity_ts AS cart_ts,
       EXISTS (
           SELECT 1 FROM shop_transactions t
           WHERE t.user_id = carts.user_id AND t.product_id = carts.product_id
             AND transaction_ts BETWEEN activity_ts AND activity_ts + INTERVAL 24 HOUR
       ) AS converted
FROM (
    SELECT DISTINCT user_id, product_id, activity_ts
    FROM user_activity
    WHERE activity_type = 'AddToCart'
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
) carts
