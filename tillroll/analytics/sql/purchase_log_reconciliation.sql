WITH records AS (
    SELECT 'log_only' AS side, log_id AS record_id, user_id, product_id, activity_ts AS event_ts
    FROM user_activity
    WHERE activity_type = 'Purchase'
    UNION
    SELECT 'transaction_only', transaction_id, user_id, product_id, transaction_ts
    FROM shop_transactions
)
SELECT * FROM records own
ANTI JOIN records other
    ON other.user_id = own.user_id AND other.product_id = own.product_id AND other.side <> own.side
   AND other.event_ts BETWEEN own.event_ts - INTERVAL 5 MINUTE AND own.event_ts + INTERVAL 5 MINUTE
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND event_ts IS NOT NULL
