SELECT t.category AS sold_category, p.category AS catalog_category,
       count(DISTINCT product_id) AS products, count(*) AS sales,
       coalesce(sum(revenue), 0)::DOUBLE AS total_revenue
FROM shop_transactions t JOIN (${current_products}) p USING (product_id)
WHERE t.category IS DISTINCT FROM p.category
GROUP BY ALL
