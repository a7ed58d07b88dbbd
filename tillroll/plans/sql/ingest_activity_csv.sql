SELECT f[1] AS log_id, f[2] AS user_id, f[3] AS activity_type, f[4] AS product_id,
       ${timestamp} AS activity_ts, len(f)::INT AS n_fields
FROM (SELECT *, f[5] AS stamp FROM (${plain_activity}))
WHERE len(f) >= 2
