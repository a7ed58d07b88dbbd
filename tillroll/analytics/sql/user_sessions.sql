SELECT user_id, session_no, min(activity_ts) AS started_at, max(activity_ts) AS ended_at,
       count(*) AS interactions, count(DISTINCT product_id) AS products,
       count(*) FILTER (activity_type = 'AddToCart') AS carts,
       count(*) FILTER (activity_type = 'Purchase') AS purchases
FROM (${session_rows})
GROUP BY user_id, session_no
