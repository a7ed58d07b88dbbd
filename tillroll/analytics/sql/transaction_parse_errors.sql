SELECT file_name, count(*) FILTER (is_header) AS headers,
       count(*) FILTER (NOT is_header AND len(f) < 6) AS short_lines,
       count(*) FILTER (NOT is_header AND len(f) >= 6 AND revenue IS NULL) AS bad_revenue,
       count(*) FILTER (NOT is_header AND revenue IS NOT NULL) AS accepted,
       short_lines + bad_revenue AS parse_errors
FROM (SELECT *, f[1] = 'TransactionID' AS is_header FROM (${quoted_transactions}))
GROUP BY file_name
