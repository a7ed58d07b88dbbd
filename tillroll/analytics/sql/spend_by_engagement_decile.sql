WITH users AS (
    SELECT user_id, count(*) AS interactions,
           10 * (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1) // count(*) OVER () + 1
               AS decile
    FROM user_activity
    WHERE user_id IS NOT NULL
    GROUP BY user_id
), spend AS (
    SELECT user_id, count(*) AS sales, sum(revenue) AS revenue
    FROM shop_transactions
    GROUP BY user_id
)
SELECT decile::INT AS decile, count(*) AS users, sum(interactions)::BIGINT AS interactions,
       count(sales) AS buyers, coalesce(sum(sales), 0)::BIGINT AS sales,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       coalesce(sum(sales), 0) / sum(interactions) AS conversion_rate
FROM users LEFT JOIN spend USING (user_id)
GROUP BY decile
