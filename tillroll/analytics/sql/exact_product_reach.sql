-- The counts that the product reach estimates.
SELECT product_id, count(DISTINCT user_id) FILTER (NOT is_sale) AS visitors,
       count(DISTINCT user_id) FILTER (is_sale) AS buyers
FROM (${categorized_facts})
WHERE user_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY product_id
