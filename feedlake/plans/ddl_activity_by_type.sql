-- reads: history_latest_records
SELECT attributes->>'$.ddl_type' AS ddl_type, database, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE query_state = 'EXCEPTION')::BIGINT AS n_failed,
       min(start_time) AS first_start, max(start_time) AS last_start
FROM history_latest_records WHERE query_type = 'DDL'
GROUP BY ALL
