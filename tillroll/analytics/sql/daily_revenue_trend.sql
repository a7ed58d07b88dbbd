WITH sold AS (
    SELECT category, transaction_ts::DATE AS day, sum(revenue) AS amount
    FROM shop_transactions
    WHERE transaction_ts IS NOT NULL AND revenue IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM sold
    GROUP BY category
), daily AS (
    SELECT c.category, c.day AS sale_date, coalesce(amount, 0) AS amount
    FROM calendar c
    LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.day = c.day
)
SELECT category, sale_date, amount::DOUBLE AS revenue,
       avg(amount) OVER (by_day ROWS 6 PRECEDING) AS avg_7d,
       (amount - lag(amount, 7) OVER by_day)::DOUBLE AS change_7d,
       (sum(amount) OVER by_day)::DOUBLE AS running_revenue
FROM daily
WINDOW by_day AS (PARTITION BY category ORDER BY sale_date)
