WITH seen AS (
    SELECT f[4] AS product_id, count(*) AS n FROM (${plain_activity}) WHERE len(f) >= 4 GROUP BY ALL
), sold AS (
    SELECT f[4] AS product_id, max(f[3]) AS category, count(*) AS n, sum(revenue) AS total
    FROM (${plain_transactions})
    WHERE f[1] <> 'TransactionID' AND revenue IS NOT NULL
    GROUP BY ALL
)
SELECT product_id, coalesce(category, '') AS category, coalesce(seen.n, 0) AS interactions,
       coalesce(sold.n, 0) AS sales, coalesce(sold.n / seen.n, 0) AS conversion_rate,
       coalesce(total, 0)::DOUBLE AS total_revenue
FROM seen FULL JOIN sold USING (product_id)
