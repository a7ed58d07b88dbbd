WITH facts AS (${categorized_facts}), totals AS (
    SELECT category, count(*) FILTER (NOT is_sale) AS interactions,
           count(DISTINCT user_id) FILTER (NOT is_sale) AS active_users,
           count(*) FILTER (is_sale) AS sales, count(DISTINCT user_id) FILTER (is_sale) AS buyers,
           coalesce(sales / nullif(interactions, 0), 0) AS conversion_rate,
           coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
    FROM facts
    GROUP BY category
), peaks AS (
    SELECT category, hour(ts)::INT AS peak_hour
    FROM facts
    WHERE is_sale AND ts IS NOT NULL
    GROUP BY category, peak_hour
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, peak_hour) = 1
), best AS (
    SELECT category, product_id AS top_product_id
    FROM facts
    WHERE product_id IS NOT NULL AND revenue IS NOT NULL
    GROUP BY category, product_id
    QUALIFY row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, product_id) = 1
)
SELECT * FROM totals LEFT JOIN peaks USING (category) LEFT JOIN best USING (category)
