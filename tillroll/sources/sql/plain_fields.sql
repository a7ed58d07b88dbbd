-- The fields of `line`, split at every comma, without trailing empty ones.
string_split(rtrim(line, ','), ',')
