WITH spans AS (
    SELECT user_id, activity_ts,
           count(*) OVER (PARTITION BY user_id ORDER BY epoch_us(activity_ts)
                          RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span,
           count(*) OVER (PARTITION BY user_id) AS interactions
    FROM user_activity
    WHERE user_id IS NOT NULL AND activity_ts IS NOT NULL
)
SELECT user_id, in_span AS peak_interactions, activity_ts AS peak_start, interactions
FROM spans
WHERE in_span >= 20
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY in_span DESC, activity_ts) = 1
