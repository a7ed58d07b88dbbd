WITH sales AS (
    SELECT transaction_id, product_id,
           (revenue::DECIMAL(28, 2) * 100)::BIGINT // quantity AS unit_cents
    FROM shop_transactions
    WHERE product_id IS NOT NULL AND quantity > 0 AND revenue > 0
), medians AS (
    SELECT product_id, list_sort(list(unit_cents))[(count(*) + 1) // 2] AS median_cents
    FROM sales
    GROUP BY product_id
    HAVING count(*) >= 5
)
SELECT * FROM sales JOIN medians USING (product_id)
WHERE unit_cents > 5 * median_cents OR 5 * unit_cents < median_cents
