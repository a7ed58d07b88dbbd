WITH sales AS (
    SELECT user_id, revenue, date_trunc('week', transaction_ts)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM shop_transactions
    WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM sales GROUP BY cohort_week
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_no, cohort_size,
       count(DISTINCT user_id) AS buyers, buyers / cohort_size AS retention,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM sales JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
