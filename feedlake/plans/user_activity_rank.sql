-- reads: history_latest_state
WITH per AS (
  SELECT CAST(timezone('UTC', start_time) AS DATE) AS day, "user", count(*)::BIGINT AS n
  FROM history_latest_state WHERE "user" IS NOT NULL AND start_time IS NOT NULL GROUP BY ALL)
SELECT day, "user", n, dense_rank() OVER (PARTITION BY day ORDER BY n DESC)::INT AS rank,
       n::DOUBLE / sum(n) OVER (PARTITION BY day) AS share
FROM per
