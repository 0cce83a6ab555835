-- reads: history_latest_records
SELECT query_id, query_type, query_state, "user", database, coordinator_host, pool, start_time,
       end_time, duration_ms, rows_produced, statement, network_address, last_seen
FROM history_latest_records
