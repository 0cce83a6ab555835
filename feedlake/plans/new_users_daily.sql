-- reads: history_latest_state
WITH rows AS (
  SELECT "user", CAST(timezone('UTC', start_time) AS DATE) AS day
  FROM history_latest_state WHERE "user" IS NOT NULL AND start_time IS NOT NULL),
firsts AS (SELECT "user", min(day) AS first_day FROM rows GROUP BY ALL)
SELECT r.day, count(DISTINCT r."user")::BIGINT AS n_active,
       count(DISTINCT r."user") FILTER (WHERE r.day = f.first_day)::BIGINT AS n_new,
       count(*) FILTER (WHERE r.day = f.first_day)::BIGINT AS n_queries_new
FROM rows r JOIN firsts f USING ("user")
GROUP BY r.day
