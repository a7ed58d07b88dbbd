SELECT user_id, started_at, ended_at, interactions, purchases > 0 AS converted
FROM (${user_sessions})
