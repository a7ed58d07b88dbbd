-- The fields of `line` as a CSV record with quoting.
[
    CASE WHEN starts_with(raw, '"')
         THEN replace(regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 1, 's'), '""', '"')
              || regexp_extract(raw, '^"((?:[^"]|"")*)"?(.*)', 2, 's')
         ELSE raw END
    FOR raw IN regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1)
]
