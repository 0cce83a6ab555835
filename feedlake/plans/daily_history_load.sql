-- Rows each history table receives from the load of 2026-03-19 (as_of 2026-03-20).
WITH day AS (
  SELECT *, row_number() OVER (PARTITION BY cluster, slice_start
                               ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM history_responses
  WHERE slice_start >= TIMESTAMPTZ '2026-03-19 00:00:00+00' AND slice_start < TIMESTAMPTZ '2026-03-20 00:00:00+00'),
used AS (
  SELECT body FROM day WHERE rn = 1 AND http_status = 200 AND json_valid(body)
    AND json_type(body) = 'OBJECT' AND json_type(body, '$.queries') = 'ARRAY'),
recs AS (SELECT unnest(from_json(json_extract(body, '$.queries'), '["json"]')) AS rec FROM used),
types AS (SELECT unnest(['QUERY', 'DDL', 'DML']) AS query_type)
SELECT t.query_type, count(r.rec)::BIGINT AS n
FROM types t LEFT JOIN recs r ON json_type(r.rec) = 'OBJECT' AND r.rec->>'$.queryType' = t.query_type
GROUP BY t.query_type
