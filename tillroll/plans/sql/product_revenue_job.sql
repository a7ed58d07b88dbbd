SELECT f[4] AS product_id, count(*) AS sales, sum(revenue)::DOUBLE AS total_revenue,
       sum(revenue)::DOUBLE / count(*) AS avg_revenue
FROM (${quoted_transactions})
WHERE f[1] <> 'TransactionID' AND revenue IS NOT NULL
GROUP BY ALL
