SELECT 'transactions' AS source, line_id, file_name, 'bad_revenue' AS reason, line
FROM (${plain_transactions})
WHERE len(f) >= 6 AND f[1] <> 'TransactionID' AND revenue IS NULL
UNION ALL
SELECT 'products', line_id, file_name, if(len(f) < 4, 'short_line', 'bad_price'), line
FROM (${catalog_entries})
WHERE price IS NULL
