WITH products AS (
    SELECT product_id, sum(revenue) AS amount
    FROM shop_transactions
    WHERE product_id IS NOT NULL
    GROUP BY product_id
    HAVING amount > 0
), ranked AS (
    SELECT *, row_number() OVER best_first AS rank, sum(amount) OVER best_first AS cumulative,
           sum(amount) OVER () AS grand
    FROM products
    WINDOW best_first AS (ORDER BY amount DESC, product_id)
)
SELECT product_id, amount::DOUBLE AS total_revenue, rank,
       cumulative::DOUBLE / grand::DOUBLE AS cumulative_share,
       CASE WHEN 100 * (cumulative - amount) < 80 * grand THEN 'A'
            WHEN 100 * (cumulative - amount) < 95 * grand THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
