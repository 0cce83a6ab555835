-- History rows (all dumps, then every response day) whose startTime falls on 2026-03-15.
WITH lines AS (
  SELECT CASE WHEN json_type(line) = 'OBJECT' THEN [line::json]
              WHEN json_type(line) = 'ARRAY' THEN from_json(line::json, '["json"]') END AS els
  FROM history_dumps WHERE json_valid(line)),
dump AS (SELECT unnest(els) AS rec FROM lines),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cluster, slice_start ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM history_responses),
used AS (
  SELECT body FROM ranked WHERE rn = 1 AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.queries') = 'ARRAY'),
resp AS (SELECT unnest(from_json(json_extract(body, '$.queries'), '["json"]')) AS rec FROM used),
recs AS (SELECT rec FROM dump UNION ALL SELECT rec FROM resp),
hits AS (
  SELECT rec->>'$.queryType' AS query_type FROM recs
  WHERE json_type(rec) = 'OBJECT'
    AND CAST(timezone('UTC', TRY_CAST(rec->>'$.startTime' AS TIMESTAMPTZ)) AS DATE) = DATE '2026-03-15'),
types AS (SELECT unnest(['QUERY', 'DDL', 'DML']) AS query_type)
SELECT t.query_type, count(h.query_type)::BIGINT AS n,
       t.query_type || ' Yesterday Query History Records Saved Count = ' || count(h.query_type)::VARCHAR AS message
FROM types t LEFT JOIN hits h ON h.query_type = t.query_type GROUP BY t.query_type
