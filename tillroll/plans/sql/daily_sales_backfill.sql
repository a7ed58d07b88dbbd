SELECT transaction_ts::DATE AS sale_date, category, count(*) AS sales,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
       count(*) FILTER (file_date > transaction_ts::DATE) AS late_sales,
       max(file_date) AS last_file_date
FROM shop_transactions
WHERE transaction_ts IS NOT NULL
GROUP BY ALL
