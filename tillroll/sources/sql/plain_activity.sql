-- Activity lines other than headers, with their fields as `f`.
SELECT * FROM (SELECT *, ${plain_fields} AS f FROM activity_lines) WHERE f[1] <> 'LogID'
