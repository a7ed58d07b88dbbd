SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, product_id)::INT AS rank,
       product_id, count(*) AS interactions
FROM (
    SELECT product_id,
           time_bucket(INTERVAL 6 HOUR, activity_ts) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM user_activity
    WHERE product_id IS NOT NULL AND activity_ts IS NOT NULL
)
GROUP BY window_start, product_id
QUALIFY rank <= 5
