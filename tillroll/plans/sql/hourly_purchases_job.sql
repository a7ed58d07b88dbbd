SELECT f[3] AS category, hour(transaction_ts)::INT AS hour, count(*) AS purchases
FROM (${plain_transactions})
WHERE len(f) = 7 AND transaction_ts IS NOT NULL
GROUP BY ALL
