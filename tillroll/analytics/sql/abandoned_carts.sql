SELECT user_id, product_id, cart_ts, price::DOUBLE AS price
FROM (${cart_outcomes}) LEFT JOIN (${current_products}) USING (product_id)
WHERE NOT converted
