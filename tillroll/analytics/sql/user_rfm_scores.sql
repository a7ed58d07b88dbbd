WITH users AS (
    SELECT user_id,
           (max(max(transaction_ts::DATE)) OVER () - max(transaction_ts::DATE))::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(revenue), 0) AS spent, count(*) OVER () AS n
    FROM shop_transactions
    WHERE user_id IS NOT NULL AND transaction_ts IS NOT NULL
    GROUP BY user_id
)
SELECT user_id, recency_days, frequency, spent::DOUBLE AS monetary,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // n)::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // n)::INT AS m_score
FROM users
