WITH sold AS (
    SELECT category, transaction_ts::DATE AS day, count(*) AS sales
    FROM shop_transactions
    WHERE transaction_ts IS NOT NULL
    GROUP BY ALL
), calendar AS (
    SELECT category, min(day) AS first_day,
           unnest(generate_series(
               min(day), (SELECT max(file_date) FROM shop_transactions), INTERVAL 1 DAY
           ))::DATE AS sale_date
    FROM sold
    GROUP BY category
), judged AS (
    SELECT c.category, sale_date, coalesce(s.sales, 0) AS sales,
           avg(coalesce(s.sales, 0)) OVER (
               PARTITION BY c.category, isodow(sale_date) ORDER BY sale_date
               ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
           ) AS usual_sales
    FROM calendar c
    LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.day = sale_date
    QUALIFY sale_date >= first_day + 28
)
SELECT *, (sales - usual_sales) / sqrt(usual_sales + 1) AS deviation
FROM judged
WHERE abs(deviation) >= 4
