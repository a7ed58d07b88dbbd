-- Transaction lines split at every comma, with their fields as `f`.
SELECT *, ${money} AS revenue, ${timestamp} AS transaction_ts
FROM (SELECT *, ${plain_fields} AS f, f[6] AS amount, f[7] AS stamp FROM transaction_lines)
