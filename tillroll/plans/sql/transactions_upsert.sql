SELECT * REPLACE (revenue::DOUBLE AS revenue)
FROM shop_transactions t
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY file_date DESC, t.revenue DESC NULLS LAST, transaction_ts DESC NULLS LAST,
             quantity DESC NULLS LAST, product_id DESC NULLS LAST, user_id DESC NULLS LAST,
             category DESC NULLS LAST
) = 1
