-- reads: history_latest_state
SELECT CASE grouping(database, query_type) WHEN 0 THEN 'database_type' WHEN 1 THEN 'database' ELSE 'all' END AS level,
       database, query_type, count(*)::BIGINT AS n, coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM history_latest_state
GROUP BY ROLLUP (database, query_type)
