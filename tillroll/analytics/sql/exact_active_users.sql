-- The counts that the daily summaries estimate.
SELECT grain, date_trunc(grain, ts)::DATE AS period_start, category, count(*) AS interactions,
       count(DISTINCT user_id) AS active_users
FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM (${categorized_facts}))
WHERE NOT is_sale AND user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY ALL
