SELECT t.transaction_id, t.user_id, t.product_id, t.transaction_ts,
       count(activity_ts) AS prior_browses, max(activity_ts) AS last_browse_ts,
       (epoch_us(t.transaction_ts) - epoch_us(max(activity_ts))) // 1000000 AS lag_seconds
FROM (
    SELECT DISTINCT transaction_id, user_id, product_id, transaction_ts
    FROM shop_transactions
    WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL
) t
LEFT JOIN (SELECT * FROM user_activity WHERE activity_type = 'Browse') b
    ON b.user_id = t.user_id AND b.product_id = t.product_id AND activity_ts <= transaction_ts
GROUP BY t.transaction_id, t.user_id, t.product_id, t.transaction_ts
