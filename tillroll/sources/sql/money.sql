-- The text `amount` in exact cents, or null.
CASE WHEN regexp_full_match(amount, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
     THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END
