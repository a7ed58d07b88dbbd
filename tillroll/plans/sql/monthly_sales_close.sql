WITH closes AS (
    SELECT close_month, lead(close_month) OVER (ORDER BY close_month) AS next_close
    FROM (
        SELECT DISTINCT date_trunc('month', file_date)::DATE AS close_month FROM shop_transactions
    )
), standing AS (
    SELECT close_month, next_close, date_trunc('month', transaction_ts)::DATE AS sale_month,
           category, revenue
    FROM closes
    JOIN shop_transactions ON file_date <= last_day(close_month)
    QUALIFY 1 = row_number() OVER (
        PARTITION BY close_month, transaction_id
        ORDER BY file_date DESC, revenue DESC, transaction_ts DESC, quantity DESC, product_id DESC,
                 user_id DESC, category DESC
    )
), compared AS (
    SELECT close_month, sale_month, category, revenue, 1 AS sign FROM standing
    UNION ALL
    SELECT next_close, sale_month, category, revenue, -1 FROM standing WHERE next_close IS NOT NULL
)
SELECT close_month, sale_month, category, count(*) FILTER (sign = 1) AS sales,
       coalesce(sum(revenue) FILTER (sign = 1), 0)::DOUBLE AS total_revenue,
       sum(sign)::BIGINT AS sales_change, coalesce(sum(sign * revenue), 0)::DOUBLE AS revenue_change
FROM compared
GROUP BY close_month, sale_month, category
HAVING sales_change <> 0 OR revenue_change <> 0
