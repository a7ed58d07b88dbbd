-- The products that each user touched before 3 June 2024, and from then on.
SELECT DISTINCT user_id, product_id, activity_ts >= '2024-06-03' AS is_later
FROM user_activity
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
