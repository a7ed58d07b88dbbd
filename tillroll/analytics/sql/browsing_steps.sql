WITH views AS (
    SELECT DISTINCT user_id, activity_ts, product_id
    FROM user_activity
    WHERE activity_type = 'Browse'
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
), steps AS (
    SELECT product_id AS source, lead(product_id) OVER in_order AS target
    FROM views
    WINDOW in_order AS (PARTITION BY user_id ORDER BY activity_ts, product_id)
    QUALIFY lead(activity_ts) OVER in_order <= activity_ts + INTERVAL 30 MINUTE
)
SELECT source, target, count(*) AS weight FROM steps WHERE source <> target GROUP BY ALL
