-- History rows (all dumps, then every response day) per UTC day of startTime and table.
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
t AS (
  SELECT rec->>'$.queryType' AS query_type,
         CAST(timezone('UTC', TRY_CAST(rec->>'$.startTime' AS TIMESTAMPTZ)) AS DATE) AS day
  FROM recs WHERE json_type(rec) = 'OBJECT')
SELECT day, query_type, count(*)::BIGINT AS n FROM t
WHERE day IS NOT NULL AND query_type IN ('QUERY', 'DDL', 'DML') GROUP BY ALL
