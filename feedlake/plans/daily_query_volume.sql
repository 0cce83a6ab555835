-- reads: history_latest_state
SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, query_type, query_state,
       count(*)::BIGINT AS n, sum(duration_ms)::BIGINT AS total_duration_ms,
       count(DISTINCT "user")::BIGINT AS n_users
FROM history_latest_state WHERE start_time IS NOT NULL
GROUP BY ALL
