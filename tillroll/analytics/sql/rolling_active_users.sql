WITH active AS (
    SELECT DISTINCT user_id, activity_ts::DATE AS day,
           min(activity_ts::DATE) OVER (PARTITION BY user_id) AS first_day
    FROM user_activity
    WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL
)
SELECT d.day AS activity_date,
       count(DISTINCT user_id) FILTER (a.day = d.day) AS users_1d,
       count(DISTINCT user_id) FILTER (a.day > d.day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_day = d.day) AS new_users
FROM (SELECT DISTINCT day FROM active) d
JOIN active a ON a.day BETWEEN d.day - 27 AND d.day
GROUP BY d.day
