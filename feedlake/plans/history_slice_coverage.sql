-- Per cluster and expected 30-minute slice: responses, records held and cap reached.
WITH r AS (
  SELECT *, CASE WHEN http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
                      AND json_type(body, '$.queries') = 'ARRAY' THEN json_array_length(body, '$.queries') END AS n
  FROM history_responses),
latest AS (
  SELECT cluster, slice_start, count(*) OVER (PARTITION BY cluster, slice_start) AS n_responses, n, request_limit,
         row_number() OVER (PARTITION BY cluster, slice_start ORDER BY fetched_at DESC, response_id DESC) AS rn
  FROM r),
span AS (SELECT cluster, min(slice_start) AS lo, max(slice_start) AS hi FROM history_responses GROUP BY cluster),
grid AS (SELECT cluster, unnest(generate_series(lo, hi, INTERVAL 30 MINUTE)) AS slice_start FROM span)
SELECT g.cluster, g.slice_start, coalesce(l.n_responses, 0)::BIGINT AS n_responses, l.n::BIGINT AS n_records,
       CASE WHEN l.n IS NULL THEN NULL ELSE l.n >= l.request_limit END AS saturated
FROM grid g LEFT JOIN latest l ON l.cluster = g.cluster AND l.slice_start = g.slice_start AND l.rn = 1
