-- reads: history_latest_state
SELECT * FROM (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS day,
         row_number() OVER (PARTITION BY CAST(timezone('UTC', start_time) AS DATE)
                            ORDER BY duration_ms DESC, query_id ASC)::INT AS rank,
         query_id, "user", pool, duration_ms, statement
  FROM history_latest_state WHERE start_time IS NOT NULL AND duration_ms IS NOT NULL)
WHERE rank <= 10
