-- Activity rows with the number of their user's session.
SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY activity_ts)::INT AS session_no
FROM (
    SELECT *, coalesce(activity_ts > lag(activity_ts) OVER (PARTITION BY user_id ORDER BY activity_ts)
                                     + INTERVAL 30 MINUTE, true)::INT AS opens
    FROM user_activity
    WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL
)
