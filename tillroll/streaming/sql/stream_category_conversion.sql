SELECT ts::DATE AS event_date, category, count(*) FILTER (NOT is_sale) AS interactions,
       count(*) FILTER (is_sale) AS sales,
       coalesce(sales / nullif(interactions, 0), 0) AS conversion_rate,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM (${categorized_facts})
WHERE ts IS NOT NULL
GROUP BY event_date, category
