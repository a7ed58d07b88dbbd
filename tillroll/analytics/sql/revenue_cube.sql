SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month_start) + 1] AS grain,
       category, month_start, count(*) AS sales, count(DISTINCT user_id) AS buyers,
       coalesce(sum(quantity), 0)::BIGINT AS units,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM (SELECT *, date_trunc('month', transaction_ts)::DATE AS month_start FROM shop_transactions)
GROUP BY CUBE (category, month_start)
HAVING count(*) > 0
