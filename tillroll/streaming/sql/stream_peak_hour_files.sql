SELECT *, row_number() OVER (PARTITION BY category ORDER BY purchases DESC, hour) = 1 AS is_peak
FROM (${hourly_purchases_job})
