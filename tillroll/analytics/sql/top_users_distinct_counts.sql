SELECT user_id, interactions
FROM (SELECT user_id, count(*) AS interactions FROM user_activity GROUP BY user_id)
QUALIFY row_number() OVER (PARTITION BY interactions ORDER BY user_id NULLS FIRST) = 1
ORDER BY interactions DESC
LIMIT 10
