SELECT min(user_id) AS user_id, interactions, min(user_id) || chr(9) || interactions AS report_line
FROM (
    SELECT f[2] AS user_id, count(*) AS interactions
    FROM (${plain_activity})
    WHERE len(f) >= 2
    GROUP BY ALL
)
GROUP BY interactions
ORDER BY interactions DESC
LIMIT 10
