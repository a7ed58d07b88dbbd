WITH visits AS (
    SELECT *, day - lag(day) OVER (PARTITION BY category, user_id ORDER BY day) AS gap
    FROM (
        SELECT DISTINCT category, user_id, transaction_ts::DATE AS day
        FROM shop_transactions
        WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL
    )
)
SELECT category, count(DISTINCT user_id) AS buyers,
       count(DISTINCT user_id) FILTER (gap IS NOT NULL) AS repeat_buyers, count(gap) AS gaps,
       avg(gap) AS avg_gap_days, median(gap)::DOUBLE AS median_gap_days
FROM visits
GROUP BY category
