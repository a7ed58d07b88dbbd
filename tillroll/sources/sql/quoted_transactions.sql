-- Transaction lines read with quoting, with their fields as `f`.
SELECT *, ${money} AS revenue, ${timestamp} AS transaction_ts
FROM (
    SELECT *, f[6] AS amount, f[7] AS stamp
    FROM (SELECT *, ${quoted_fields} AS f FROM transaction_lines)
)
