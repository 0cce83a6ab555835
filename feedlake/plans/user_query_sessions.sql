-- reads: history_latest_state
WITH r AS (
  SELECT "user", start_time, duration_ms,
         CASE WHEN lag(start_time) OVER w IS NULL OR start_time > lag(start_time) OVER w + INTERVAL 30 MINUTE
              THEN 1 ELSE 0 END AS new
  FROM history_latest_state WHERE "user" IS NOT NULL AND start_time IS NOT NULL
  WINDOW w AS (PARTITION BY "user" ORDER BY start_time)),
s AS (SELECT *, sum(new) OVER (PARTITION BY "user" ORDER BY start_time ROWS UNBOUNDED PRECEDING) AS sid FROM r)
SELECT "user", min(start_time) AS session_start, max(start_time) AS session_end, count(*)::BIGINT AS n_queries,
       coalesce(sum(duration_ms), 0)::BIGINT AS total_duration_ms
FROM s GROUP BY "user", sid
