SELECT category, hour AS peak_hour, purchases
FROM (${hourly_purchases})
QUALIFY row_number() OVER (PARTITION BY category ORDER BY purchases DESC, hour) = 1
