WITH RECURSIVE events AS (
    SELECT DISTINCT user_id, activity_ts, activity_type, product_id,
           list_position(['Browse', 'AddToCart', 'Purchase'], activity_type) AS stage
    FROM user_activity
    WHERE activity_type IN ('Browse', 'AddToCart', 'Purchase')
      AND user_id IS NOT NULL AND product_id IS NOT NULL AND activity_ts IS NOT NULL
), moves AS (
    SELECT product_id, activity_type, lead(product_id) OVER in_order AS next_product,
           CASE WHEN lead(activity_ts) OVER in_order <= activity_ts + INTERVAL 30 MINUTE
                THEN lead(activity_type) OVER in_order END AS next_type
    FROM events
    WINDOW in_order AS (PARTITION BY user_id ORDER BY activity_ts, stage, product_id)
    QUALIFY activity_type <> 'Purchase'
), walks AS (
    SELECT 0 AS step, product_id, activity_type, count(*) AS moves, 0::DOUBLE AS chance
    FROM moves
    GROUP BY product_id, activity_type
    UNION ALL
    SELECT own.step + 1, m.product_id, m.activity_type, count(*),
           avg(CASE WHEN next_type = 'Purchase' THEN 1 ELSE coalesce(onward.chance, 0) END)
    FROM moves m
    JOIN walks own USING (product_id, activity_type)
    LEFT JOIN walks onward ON onward.product_id = next_product AND onward.activity_type = next_type
    WHERE own.step < 10
    GROUP BY own.step, m.product_id, m.activity_type
)
SELECT product_id, activity_type, moves, chance AS purchase_probability FROM walks WHERE step = 10
