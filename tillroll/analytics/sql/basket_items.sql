-- The distinct products of each user and day.
SELECT DISTINCT user_id, transaction_ts::DATE AS day, product_id
FROM shop_transactions
WHERE user_id IS NOT NULL AND product_id IS NOT NULL AND transaction_ts IS NOT NULL
