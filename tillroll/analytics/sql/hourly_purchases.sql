SELECT category, hour(transaction_ts)::INT AS hour, count(*) AS purchases
FROM shop_transactions
WHERE transaction_ts IS NOT NULL
GROUP BY ALL
