-- reads: history_latest_state
SELECT coordinator_host, date_trunc('hour', timezone('UTC', start_time)) AS hour, count(*)::BIGINT AS n_started,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms,
       count(*) FILTER (WHERE end_time IS NULL)::BIGINT AS n_running_at_end
FROM history_latest_state WHERE start_time IS NOT NULL
GROUP BY ALL
