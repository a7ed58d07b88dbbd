WITH changes AS (
    SELECT product_id, valid_from AS change_date,
           lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS old_price,
           price AS new_price
    FROM (${catalog_history})
    QUALIFY old_price <> new_price
), delivered AS (
    SELECT min(file_date) AS first_day, max(file_date) AS last_day
    FROM (SELECT file_date FROM user_activity UNION SELECT file_date FROM shop_transactions)
), around AS (
    SELECT c.*, first_day, last_day, is_sale, revenue, ts::DATE >= change_date AS is_after
    FROM changes c
    CROSS JOIN delivered
    LEFT JOIN (${categorized_facts}) f
        ON f.product_id = c.product_id AND ts::DATE BETWEEN change_date - 14 AND change_date + 13
        AND ts::DATE BETWEEN first_day AND last_day
)
SELECT product_id, change_date, old_price, new_price,
       count(*) FILTER (NOT is_after AND NOT is_sale) AS interactions_before,
       count(*) FILTER (NOT is_after AND is_sale) AS sales_before,
       coalesce(sum(revenue) FILTER (NOT is_after), 0)::DOUBLE AS total_revenue_before,
       count(*) FILTER (is_after AND NOT is_sale) AS interactions_after,
       count(*) FILTER (is_after AND is_sale) AS sales_after,
       coalesce(sum(revenue) FILTER (is_after), 0)::DOUBLE AS total_revenue_after,
       len([n FOR n IN range(-14, 0) IF change_date + n::INT BETWEEN first_day AND last_day])
           AS days_before,
       len([n FOR n IN range(14) IF change_date + n::INT BETWEEN first_day AND last_day])
           AS days_after
FROM around
GROUP BY product_id, change_date, old_price, new_price, first_day, last_day
