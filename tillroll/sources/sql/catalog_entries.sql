-- Catalog lines after the first of each file, with their fields as `f`.
SELECT *, ${money} AS price
FROM (SELECT *, f[4] AS amount FROM (SELECT *, ${quoted_fields} AS f FROM product_lines))
QUALIFY line_id > min(line_id) OVER (PARTITION BY file_name)
