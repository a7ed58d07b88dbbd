WITH facts AS (
    SELECT 'activity' AS source, log_id AS record_id, user_id, product_id, activity_type,
           NULL::VARCHAR AS category, NULL::INT AS quantity, NULL::DOUBLE AS revenue,
           activity_ts AS event_ts, file_date
    FROM user_activity
    UNION ALL
    SELECT 'transactions', transaction_id, user_id, product_id, NULL, category, quantity,
           revenue::DOUBLE, transaction_ts, file_date
    FROM shop_transactions
), judged AS (
    SELECT *, user_id IS NOT NULL
              AND max(file_date) OVER () - max(file_date) OVER (PARTITION BY user_id) > 120 AS dormant
    FROM facts
)
SELECT * EXCLUDE (dormant) REPLACE (CASE WHEN NOT dormant THEN user_id END AS user_id)
FROM judged
WHERE source = 'transactions' OR NOT dormant
