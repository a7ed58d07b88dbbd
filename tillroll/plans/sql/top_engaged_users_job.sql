SELECT (row_number() OVER (ORDER BY interactions DESC, user_id))::INT AS rank, user_id, interactions
FROM (
    SELECT f[2] AS user_id, count(*) AS interactions
    FROM (${plain_activity})
    WHERE len(f) >= 2
    GROUP BY ALL
)
QUALIFY rank <= 10
