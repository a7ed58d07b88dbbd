WITH sales AS (
    SELECT category, product_id,
           ln(revenue / quantity) - avg(ln(revenue / quantity)) OVER in_product AS x,
           ln(quantity) - avg(ln(quantity)) OVER in_product AS y
    FROM shop_transactions
    WHERE product_id IS NOT NULL AND quantity > 0 AND revenue > 0
    WINDOW in_product AS (PARTITION BY category, product_id)
)
SELECT category, count(*) AS sales, count(DISTINCT product_id) AS products,
       CASE WHEN sum(x * x) < 1e-9 THEN NULL
            WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0
            ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM sales
GROUP BY category
