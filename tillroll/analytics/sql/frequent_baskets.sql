WITH RECURSIVE items AS (${basket_items}), held AS (
    SELECT user_id, day, [product_id] AS products FROM items
    UNION ALL
    SELECT user_id, day, list_append(products, product_id)
    FROM held JOIN items USING (user_id, day)
    WHERE product_id > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= 5
)
SELECT array_to_string(products, ',') AS product_ids, len(products)::INT AS set_size,
       count(*) AS baskets, count(*) / (SELECT count(DISTINCT (user_id, day)) FROM items) AS support
FROM held
WHERE len(products) >= 2
GROUP BY products
