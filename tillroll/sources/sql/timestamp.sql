-- The text `stamp` as a real date and time, or null.
CASE WHEN regexp_full_match(stamp, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
          AND NOT starts_with(stamp, '0000')
     THEN try_cast(stamp AS TIMESTAMP) END
