SELECT category, sum(interactions)::BIGINT AS interactions, sum(sales)::BIGINT AS sales,
       coalesce(sum(sales) / nullif(sum(interactions), 0), 0) AS conversion_rate
FROM (${product_conversion})
GROUP BY category
