-- reads: history_latest_state
SELECT "user", CAST(timezone('UTC', start_time) AS DATE) AS day, count(*)::BIGINT AS n_queries,
       count(*) FILTER (WHERE query_state = 'EXCEPTION')::BIGINT AS n_failed,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       coalesce(sum(rows_produced), 0)::BIGINT AS total_rows
FROM history_latest_state WHERE "user" IS NOT NULL AND start_time IS NOT NULL
GROUP BY ALL
