SELECT f[1] AS transaction_id, f[2] AS user_id, f[3] AS category, f[4] AS product_id,
       CASE WHEN regexp_full_match(f[5], '[+-]?[0-9]+') THEN try_cast(f[5] AS INT) END AS quantity,
       revenue::DOUBLE AS revenue, transaction_ts
FROM (${quoted_transactions})
WHERE f[1] <> 'TransactionID' AND revenue IS NOT NULL
