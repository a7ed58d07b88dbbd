WITH products AS (
    SELECT product_id, entry_id IS NOT NULL AS listed, coalesce(interactions, 0) AS interactions,
           coalesce(sales, 0) AS sales, coalesce(total_revenue, 0) AS total_revenue
    FROM (${product_conversion}) FULL JOIN (${current_products}) USING (product_id)
    WHERE product_id IS NOT NULL
)
SELECT *, CASE WHEN NOT listed THEN 'unlisted' WHEN sales = 0 THEN 'unsold'
               ELSE 'no_activity' END AS issue
FROM products
WHERE NOT listed OR sales = 0 OR interactions = 0
