-- The baskets that each two products share, both ways round, and those that hold either one.
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS held_by FROM (${basket_items})
)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS baskets,
       a.held_by, b.held_by AS other_held_by
FROM items a JOIN items b USING (user_id, day)
WHERE a.product_id <> b.product_id
GROUP BY ALL
