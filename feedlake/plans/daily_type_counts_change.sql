-- reads: history_latest_state
WITH r AS (
  SELECT query_type, CAST(timezone('UTC', start_time) AS DATE) AS day FROM history_latest_state
  WHERE query_type IN ('QUERY', 'DDL', 'DML') AND start_time IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
grid AS (SELECT t.query_type, d.day FROM days d, (SELECT unnest(['QUERY', 'DDL', 'DML']) AS query_type) t),
c AS (SELECT query_type, day, count(*) AS n FROM r GROUP BY ALL),
f AS (SELECT g.query_type, g.day, coalesce(c.n, 0)::BIGINT AS n FROM grid g LEFT JOIN c USING (query_type, day))
SELECT query_type, day, n, lag(n) OVER (PARTITION BY query_type ORDER BY day) AS prev_n,
       n - lag(n) OVER (PARTITION BY query_type ORDER BY day) AS change
FROM f
