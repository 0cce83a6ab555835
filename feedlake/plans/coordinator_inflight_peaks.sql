-- Per coordinator and day: polls, largest in-flight list, largest reported count, mismatching polls.
WITH p AS (
  SELECT coordinator, CAST(timezone('UTC', polled_at) AS DATE) AS day,
         coalesce(json_array_length(body, '$.in_flight_queries'), 0)::BIGINT AS n,
         TRY_CAST(json_extract(body, '$.num_in_flight_queries') AS BIGINT) AS r
  FROM query_listings WHERE json_valid(body) AND json_type(body) = 'OBJECT')
SELECT coordinator, day, count(*)::BIGINT AS n_polls, max(n) AS max_in_flight, max(r) AS max_reported,
       count(*) FILTER (WHERE r IS NULL OR r <> n)::BIGINT AS n_mismatch
FROM p GROUP BY ALL
