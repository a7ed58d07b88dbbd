WITH visits AS (
    SELECT first(product_id ORDER BY activity_ts, product_id NULLS LAST) AS product_id,
           count(*) AS interactions, count(*) FILTER (activity_type = 'Purchase') AS purchases
    FROM (${session_rows})
    GROUP BY user_id, session_no
)
SELECT product_id, count(*) AS visits, count(*) FILTER (interactions = 1) AS bounces,
       count(*) FILTER (purchases > 0) AS buying_visits,
       bounces / count(*) AS bounce_rate, buying_visits / count(*) AS buying_rate
FROM visits
GROUP BY product_id
