-- Whether each user who was active before 3 June 2024 then stayed away for four weeks.
SELECT user_id, NOT bool_or(activity_ts >= '2024-06-03' AND activity_ts < '2024-07-01') AS churned
FROM user_activity
WHERE user_id IS NOT NULL
GROUP BY user_id
HAVING min(activity_ts) < '2024-06-03'
