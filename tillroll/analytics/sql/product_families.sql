WITH RECURSIVE links AS (
    SELECT product_id, other_product_id
    FROM (${basket_pairs})
    WHERE baskets >= 2 AND 20 * baskets >= greatest(held_by, other_held_by)
), reachable AS (
    SELECT DISTINCT product_id, product_id AS origin FROM (${basket_items})
    UNION
    SELECT other_product_id, origin
    FROM reachable JOIN links USING (product_id)
    WHERE origin < other_product_id
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reachable
GROUP BY product_id
