-- The activity rows of every user and product, and of all of its kind.
SELECT kind, id, count(*) AS interactions, sum(count(*)) OVER (PARTITION BY kind) AS all_rows
FROM (
    SELECT 'user' AS kind, user_id AS id FROM user_activity
    UNION ALL
    SELECT 'product', product_id FROM user_activity
)
WHERE id IS NOT NULL
GROUP BY kind, id
