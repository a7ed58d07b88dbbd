WITH sold AS (
    SELECT f[4] AS product_id, sum(revenue) AS total
    FROM (${quoted_transactions})
    WHERE f[1] <> 'TransactionID' AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT category,
       row_number() OVER (PARTITION BY category ORDER BY total DESC, product_id)::INT AS rank,
       product_id, product_name, total::DOUBLE AS total_revenue, price
FROM sold JOIN (${ingest_product_catalog}) USING (product_id)
QUALIFY rank <= 3
