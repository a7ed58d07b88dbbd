-- The counts that the audience overlap estimates.
WITH audiences AS (
    SELECT category, list(DISTINCT user_id) AS buyers
    FROM shop_transactions
    WHERE user_id IS NOT NULL AND category IS NOT NULL
    GROUP BY category
)
SELECT a.category AS category_a, b.category AS category_b,
       len(list_intersect(a.buyers, b.buyers)) AS shared_buyers,
       len(a.buyers) + len(b.buyers) - shared_buyers AS either_buyers
FROM audiences a JOIN audiences b ON a.category < b.category
