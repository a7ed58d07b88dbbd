-- Purchases in the 336 hours from 17 June 2024, beside the category's earlier hourly average.
WITH purchases AS (
    SELECT category, date_trunc('hour', transaction_ts) AS hour_start
    FROM shop_transactions
    WHERE category IS NOT NULL AND transaction_ts IS NOT NULL
), earlier AS (
    SELECT category,
           count(*) / (24 * (DATE '2024-06-17' - min(min(hour_start)::DATE) OVER ())) AS forecast
    FROM purchases
    WHERE hour_start < '2024-06-17'
    GROUP BY category
), hours AS (
    SELECT *, TIMESTAMP '2024-06-17' + to_hours(unnest(range(336))) AS hour_start FROM earlier
)
SELECT category, hour_start, count(purchases.category) AS actual, forecast
FROM hours LEFT JOIN purchases USING (category, hour_start)
GROUP BY category, hour_start, forecast
