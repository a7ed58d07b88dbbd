SELECT activity_ts::DATE AS activity_date,
       row_number() OVER (PARTITION BY activity_date
                          ORDER BY count(*) DESC, user_id NULLS FIRST)::INT AS rank,
       user_id, count(*) AS interactions
FROM user_activity
WHERE activity_ts IS NOT NULL
GROUP BY activity_date, user_id
QUALIFY rank <= 10
