-- Per day, query ids held by the API responses, the dumps, both, or one only.
WITH usable AS (
  SELECT body FROM history_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.queries') = 'ARRAY'),
resp AS (SELECT 'api' AS src, unnest(from_json(json_extract(body, '$.queries'), '["json"]')) AS rec FROM usable),
lines AS (
  SELECT CASE WHEN json_type(line) = 'OBJECT' THEN [line::json]
              WHEN json_type(line) = 'ARRAY' THEN from_json(line::json, '["json"]') END AS els
  FROM history_dumps WHERE json_valid(line)),
dump AS (SELECT 'dump' AS src, unnest(els) AS rec FROM lines),
r AS (
  SELECT src, rec->>'$.queryId' AS qid,
         CAST(timezone('UTC', TRY_CAST(rec->>'$.startTime' AS TIMESTAMPTZ)) AS DATE) AS day
  FROM (SELECT * FROM resp UNION ALL SELECT * FROM dump) WHERE json_type(rec) = 'OBJECT'),
per AS (
  SELECT day, qid, bool_or(src = 'api') AS api, bool_or(src = 'dump') AS dmp
  FROM r WHERE qid IS NOT NULL AND day IS NOT NULL GROUP BY ALL)
SELECT day, count(*) FILTER (WHERE api)::BIGINT AS n_api, count(*) FILTER (WHERE dmp)::BIGINT AS n_dump,
       count(*) FILTER (WHERE api AND dmp)::BIGINT AS n_both, count(*) FILTER (WHERE api AND NOT dmp)::BIGINT AS n_api_only,
       count(*) FILTER (WHERE dmp AND NOT api)::BIGINT AS n_dump_only
FROM per GROUP BY day
