-- Records delivered in a slice starting after their own start time.
WITH usable AS (
  SELECT response_id, slice_start, body FROM history_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.queries') = 'ARRAY'),
e AS (
  SELECT response_id, slice_start, from_json(json_extract(body, '$.queries'), '["json"]') AS q FROM usable),
x AS (SELECT response_id, slice_start, (generate_subscripts(q, 1) - 1)::INT AS position, unnest(q) AS rec FROM e),
t AS (
  SELECT response_id, position, rec->>'$.queryId' AS query_id, slice_start,
         TRY_CAST(rec->>'$.startTime' AS TIMESTAMPTZ) AS start_time
  FROM x WHERE json_type(rec) = 'OBJECT')
SELECT response_id, position, query_id, slice_start, start_time,
       CAST(floor(epoch_us(slice_start - start_time) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM t WHERE start_time < slice_start
