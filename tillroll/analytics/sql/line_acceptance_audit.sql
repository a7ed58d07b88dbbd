SELECT CASE WHEN len(p.f) < 6 OR p.f[1] = 'TransactionID' THEN 'skipped'
            WHEN p.revenue IS NULL THEN 'fatal' ELSE 'used' END AS conversion,
       if(len(p.f) = 7 AND p.transaction_ts IS NOT NULL, 'used', 'skipped') AS peak_hour,
       CASE WHEN q.f[1] = 'TransactionID' THEN 'skipped'
            WHEN q.revenue IS NULL THEN 'error' ELSE 'used' END AS top_products,
       count(*) AS line_count, min(line_id) AS first_line_id
FROM (${plain_transactions}) p JOIN (${quoted_transactions}) q USING (line_id)
GROUP BY ALL
