WITH sales AS (
    SELECT product_id, quantity, revenue,
           (SELECT price FROM product_catalog c
            WHERE c.product_id = t.product_id AND c.file_date <= t.transaction_ts::DATE
            ORDER BY entry_id DESC LIMIT 1)::DECIMAL(28, 2) AS price
    FROM shop_transactions t
    WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND revenue IS NOT NULL
      AND transaction_ts IS NOT NULL
)
SELECT product_id, count(price) AS priced_sales, count(*) - count(price) AS unpriced_sales,
       coalesce(sum(quantity * price), 0)::DOUBLE AS list_value,
       coalesce(sum(revenue) FILTER (price IS NOT NULL), 0)::DOUBLE AS paid,
       coalesce(sum(quantity * price - revenue), 0)::DOUBLE AS discount
FROM sales
GROUP BY product_id
