WITH ranked AS (
    SELECT date_trunc('week', transaction_ts)::DATE AS week_start, p.category, product_id,
           sum(revenue) AS amount,
           row_number() OVER (PARTITION BY week_start, p.category
                              ORDER BY sum(revenue) DESC, product_id)::INT AS rank
    FROM shop_transactions JOIN (${current_products}) p USING (product_id)
    WHERE transaction_ts IS NOT NULL AND revenue IS NOT NULL
    GROUP BY week_start, p.category, product_id
)
SELECT this.week_start, this.category, this.rank, this.product_id,
       this.amount::DOUBLE AS total_revenue, earlier.rank AS previous_rank
FROM ranked this
LEFT JOIN ranked earlier
    ON earlier.product_id = this.product_id AND earlier.week_start = this.week_start - 7
WHERE this.rank <= 3
