-- Query ids seen more than once across usable responses and dump lines.
WITH usable AS (
  SELECT body FROM history_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.queries') = 'ARRAY'),
resp AS (SELECT 'response' AS src, unnest(from_json(json_extract(body, '$.queries'), '["json"]')) AS rec FROM usable),
lines AS (
  SELECT CASE WHEN json_type(line) = 'OBJECT' THEN [line::json]
              WHEN json_type(line) = 'ARRAY' THEN from_json(line::json, '["json"]') END AS els
  FROM history_dumps WHERE json_valid(line)),
dump AS (SELECT 'dump' AS src, unnest(els) AS rec FROM lines),
r AS (
  SELECT src, rec->>'$.queryId' AS qid, rec->>'$.queryState' AS st, rec->>'$.endTime' AS en,
         CASE WHEN regexp_full_match(rec->>'$.durationMillis', '-?[0-9]+') THEN CAST(TRY_CAST(rec->>'$.durationMillis' AS BIGINT) AS VARCHAR) ELSE rec->>'$.durationMillis' END AS du,
         CASE WHEN regexp_full_match(rec->>'$.rowsProduced', '-?[0-9]+') THEN CAST(TRY_CAST(rec->>'$.rowsProduced' AS BIGINT) AS VARCHAR) ELSE rec->>'$.rowsProduced' END AS ro
  FROM (SELECT * FROM resp UNION ALL SELECT * FROM dump) WHERE json_type(rec) = 'OBJECT')
SELECT qid AS query_id, count(*)::BIGINT AS n_copies, count(*) FILTER (WHERE src = 'response')::BIGINT AS n_in_responses,
       count(*) FILTER (WHERE src = 'dump')::BIGINT AS n_in_dumps, count(DISTINCT st)::BIGINT AS n_states,
       (count(DISTINCT coalesce(st, '\x00null')) > 1 OR count(DISTINCT coalesce(en, '\x00null')) > 1
        OR count(DISTINCT coalesce(du, '\x00null')) > 1 OR count(DISTINCT coalesce(ro, '\x00null')) > 1) AS conflicting
FROM r WHERE qid IS NOT NULL GROUP BY qid HAVING count(*) >= 2
