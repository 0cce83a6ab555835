-- Ids and six timings (ms) of every 200 profile matching at least one label.
WITH found AS (
  SELECT fetch_id,
    regexp_extract_all(body, 'Query \(id=([^\r\n]+?)\)', 1)[-1] AS query_id,
    regexp_extract_all(body, 'Session ID: ([^\r\n]+)', 1)[-1] AS session_id,
    regexp_extract_all(body, 'Query submitted: ([^\r\n]+?) \(', 1)[-1] AS t1,
    regexp_extract_all(body, 'Planning finished: ([^\r\n]+?) \(', 1)[-1] AS t2,
    regexp_extract_all(body, 'Ready to start on [0-9]+ backends: ([^\r\n]+?) \(', 1)[-1] AS t3,
    regexp_extract_all(body, 'First row fetched: ([^\r\n]+?) \(', 1)[-1] AS t4,
    regexp_extract_all(body, 'ClientFetchWaitTimer: ([^\r\n]+)', 1)[-1] AS t5,
    regexp_extract_all(body, 'RowMaterializationTimer: ([^\r\n]+)', 1)[-1] AS t6
  FROM query_profiles WHERE http_status = 200),
parts AS (
  SELECT *, list_transform([t1, t2, t3, t4, t5, t6], lambda t:
    CASE WHEN regexp_full_match(t, '0|([0-9]+(\.[0-9]+)?(ms|us|ns|h|m|s))+') THEN
      list_sum(list_transform(regexp_extract_all(t, '[0-9]+(\.[0-9]+)?(ms|us|ns|h|m|s)'), lambda p:
        CAST(regexp_extract(p, '^[0-9.]+') AS DECIMAL(24,9)) *
        CASE regexp_extract(p, '[a-z]+$') WHEN 'h' THEN 3600000000000 WHEN 'm' THEN 60000000000
             WHEN 's' THEN 1000000000 WHEN 'ms' THEN 1000000 WHEN 'us' THEN 1000 ELSE 1 END))
    END) AS ns
  FROM found)
SELECT fetch_id, query_id, session_id,
  CAST(coalesce(ns[1], CASE WHEN t1 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS query_submitted,
  CAST(coalesce(ns[2], CASE WHEN t2 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS planning_finished,
  CAST(coalesce(ns[3], CASE WHEN t3 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS ready_to_start_on_backends,
  CAST(coalesce(ns[4], CASE WHEN t4 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS first_row_fetched,
  CAST(coalesce(ns[5], CASE WHEN t5 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS clientfetchwaittimer,
  CAST(coalesce(ns[6], CASE WHEN t6 = '0' THEN 0 END) AS DOUBLE) / 1000000.0 AS rowmaterializationtimer
FROM parts
WHERE coalesce(query_id, session_id, t1, t2, t3, t4, t5, t6) IS NOT NULL
