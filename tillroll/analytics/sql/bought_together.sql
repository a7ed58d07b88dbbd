SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY baskets DESC, other_product_id)::INT
           AS rank,
       other_product_id, baskets, baskets / held_by AS confidence,
       baskets / held_by
           / (other_held_by / (SELECT count(DISTINCT (user_id, day)) FROM (${basket_items}))) AS lift
FROM (${basket_pairs})
QUALIFY rank <= 3
