SELECT user_id, count(*) AS interactions,
       count(*) FILTER (activity_type = 'Browse') AS browses,
       count(*) FILTER (activity_type = 'AddToCart') AS carts,
       count(*) FILTER (activity_type = 'Purchase') AS purchases,
       interactions - browses - carts - purchases AS others,
       rank() OVER (ORDER BY count(*) DESC) AS engagement_rank
FROM user_activity
GROUP BY user_id
