-- Each category's revenues in order, in which an estimated quantile must have its place.
SELECT category, list(revenue::DOUBLE ORDER BY revenue) AS revenues
FROM shop_transactions
WHERE revenue IS NOT NULL
GROUP BY category
