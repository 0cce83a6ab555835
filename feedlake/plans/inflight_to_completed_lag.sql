-- When polls first saw each listed query in flight and completed.
WITH l AS (
  SELECT listing_id, polled_at, body FROM query_listings WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
lists AS (
  SELECT listing_id, polled_at, 'in_flight' AS list,
         coalesce(from_json(json_extract(body, '$.in_flight_queries'), '["json"]'), []) AS items FROM l
  UNION ALL
  SELECT listing_id, polled_at, 'completed' AS list,
         coalesce(from_json(json_extract(body, '$.completed_queries'), '["json"]'), []) AS items FROM l),
e AS (SELECT listing_id, polled_at, list, unnest(items)->>'$.query_id' AS query_id FROM lists),
agg AS (
  SELECT query_id, min(polled_at) FILTER (WHERE list = 'in_flight') AS first_in_flight,
         min(polled_at) FILTER (WHERE list = 'completed') AS first_completed,
         count(DISTINCT listing_id)::BIGINT AS n_polls
  FROM e WHERE query_id IS NOT NULL GROUP BY query_id)
SELECT query_id, first_in_flight, first_completed,
       CAST(floor(epoch_us(first_completed - first_in_flight) / 1000000.0) AS BIGINT) AS lag_seconds, n_polls
FROM agg
