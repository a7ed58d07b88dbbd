WITH cells AS (
    SELECT (range // 24 + 1)::INT AS weekday, (range % 24)::INT AS hour FROM range(168)
), seen AS (
    SELECT isodow(activity_ts) AS weekday, hour(activity_ts) AS hour, count(*) AS n
    FROM user_activity
    GROUP BY ALL
), sold AS (
    SELECT isodow(transaction_ts) AS weekday, hour(transaction_ts) AS hour, count(*) AS n,
           sum(revenue) AS revenue
    FROM shop_transactions
    GROUP BY ALL
)
SELECT weekday, hour, coalesce(seen.n, 0) AS interactions, coalesce(sold.n, 0) AS sales,
       coalesce(sold.n / seen.n, 0) AS conversion_rate, coalesce(revenue, 0)::DOUBLE AS total_revenue
FROM cells LEFT JOIN seen USING (weekday, hour) LEFT JOIN sold USING (weekday, hour)
