-- reads: history_latest_records
SELECT attributes->>'$.session_id' AS session_id, count(*)::BIGINT AS n_queries,
       count(DISTINCT "user")::BIGINT AS n_users,
       count(*) FILTER (WHERE query_state = 'EXCEPTION')::BIGINT AS n_failed,
       min(start_time) AS first_start, max(start_time) AS last_start,
       min(attributes->>'$.session_type') AS session_type
FROM history_latest_records
WHERE attributes->>'$.session_id' IS NOT NULL AND attributes->>'$.session_id' <> ''
GROUP BY 1
