WITH dated AS (
    SELECT *, coalesce(activity_ts::DATE, file_date) AS activity_date,
           max(file_date) OVER () - activity_date > 90 AS expired
    FROM user_activity
)
SELECT 'detail' AS tier, activity_date, product_id, activity_type, log_id, user_id, activity_ts,
       1::BIGINT AS interactions
FROM dated
WHERE NOT expired
UNION ALL
SELECT 'archive', activity_date, product_id, activity_type, NULL, NULL, NULL, count(*)
FROM dated
WHERE expired
GROUP BY activity_date, product_id, activity_type
