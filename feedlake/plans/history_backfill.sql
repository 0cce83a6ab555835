-- Rows each history table receives from all dump lines, and the lines that give no record.
WITH lines AS (
  SELECT CASE WHEN json_valid(line) AND json_type(line) = 'OBJECT' THEN [line::json]
              WHEN json_valid(line) AND json_type(line) = 'ARRAY' THEN from_json(line::json, '["json"]') END AS els
  FROM history_dumps),
objs AS (SELECT list_filter(coalesce(els, []), lambda e: json_type(e) = 'OBJECT') AS objs FROM lines),
recs AS (SELECT unnest(objs) AS rec FROM objs),
types AS (SELECT unnest(['QUERY', 'DDL', 'DML']) AS query_type)
SELECT t.query_type, count(r.rec)::BIGINT AS n
FROM types t LEFT JOIN recs r ON r.rec->>'$.queryType' = t.query_type GROUP BY t.query_type
UNION ALL
SELECT 'REJECTED', count(*)::BIGINT FROM objs WHERE len(objs) = 0
