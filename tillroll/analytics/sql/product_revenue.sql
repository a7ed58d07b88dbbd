SELECT product_id, count(*) AS sales, sum(revenue)::DOUBLE AS total_revenue,
       sum(revenue)::DOUBLE / count(*) AS avg_revenue
FROM shop_transactions
WHERE revenue IS NOT NULL
GROUP BY product_id
