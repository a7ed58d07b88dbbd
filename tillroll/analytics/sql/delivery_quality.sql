WITH delivered AS (
    SELECT 'activity' AS source, file_date, log_id AS id, activity_ts AS ts,
           [user_id::VARCHAR, activity_type, product_id::VARCHAR, activity_ts::VARCHAR] AS content
    FROM user_activity
    UNION ALL
    SELECT 'transactions', file_date, transaction_id, transaction_ts,
           [user_id::VARCHAR, category, product_id::VARCHAR, quantity::VARCHAR, revenue::VARCHAR,
            transaction_ts::VARCHAR]
    FROM shop_transactions
), marked AS (
    SELECT *, min(file_date) OVER (PARTITION BY source, id) AS first_delivery,
           dense_rank() OVER (PARTITION BY source, file_date, id ORDER BY content) AS variant
    FROM delivered
)
SELECT source, file_date, count(*) AS row_count, count(*) - count(DISTINCT (id, variant)) AS copies,
       count(DISTINCT id) FILTER (variant > 1) AS conflicting_ids,
       count(DISTINCT id) FILTER (first_delivery < file_date) AS resent_ids,
       count(*) FILTER (list_count(content) < len(content)) AS incomplete_rows,
       count(*) FILTER (ts::DATE < file_date) AS late_rows,
       max(file_date - ts::DATE)::INT AS max_delay_days
FROM marked
GROUP BY source, file_date
