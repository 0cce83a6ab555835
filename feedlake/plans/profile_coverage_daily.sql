-- reads: history_latest_state
WITH l AS (SELECT body FROM query_listings WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
listed AS (
  SELECT DISTINCT unnest(coalesce(from_json(json_extract(body, '$.in_flight_queries'), '["json"]'), []))->>'$.query_id' AS qid FROM l
  UNION
  SELECT DISTINCT unnest(coalesce(from_json(json_extract(body, '$.completed_queries'), '["json"]'), []))->>'$.query_id' AS qid FROM l),
found AS (
  SELECT regexp_extract_all(body, 'Query \(id=([^\r\n]+?)\)', 1)[-1] AS qid,
    len(regexp_extract_all(body, 'Query \(id=([^\r\n]+?)\)|Session ID: ([^\r\n]+)|Query submitted: ([^\r\n]+?) \(|Planning finished: ([^\r\n]+?) \(|Ready to start on [0-9]+ backends: ([^\r\n]+?) \(|First row fetched: ([^\r\n]+?) \(|ClientFetchWaitTimer: ([^\r\n]+)|RowMaterializationTimer: ([^\r\n]+)')) AS hits
  FROM query_profiles WHERE http_status = 200),
profiled AS (SELECT DISTINCT qid FROM found WHERE hits > 0 AND qid IS NOT NULL),
q AS (SELECT query_id, CAST(timezone('UTC', start_time) AS DATE) AS day FROM history_latest_state
      WHERE query_state IN ('FINISHED', 'EXCEPTION') AND start_time IS NOT NULL)
SELECT day, count(*)::BIGINT AS n_queries,
       count(*) FILTER (WHERE query_id IN (SELECT qid FROM listed WHERE qid IS NOT NULL))::BIGINT AS n_listed,
       count(*) FILTER (WHERE query_id IN (SELECT qid FROM profiled))::BIGINT AS n_profiled
FROM q GROUP BY day
