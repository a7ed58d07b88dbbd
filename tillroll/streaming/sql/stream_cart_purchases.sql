SELECT log_id, transaction_id, user_id, product_id, activity_ts AS cart_ts, transaction_ts,
       revenue::DOUBLE AS revenue
FROM user_activity JOIN shop_transactions USING (user_id, product_id)
WHERE activity_type = 'AddToCart'
  AND transaction_ts BETWEEN activity_ts AND activity_ts + INTERVAL 60 MINUTE
