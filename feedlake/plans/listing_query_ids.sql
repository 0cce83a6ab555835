-- One profile URL per entry of both lists of every listing whose body is a JSON object.
WITH l AS (
  SELECT listing_id, coordinator, body FROM query_listings WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
lists AS (
  SELECT listing_id, coordinator, 'in_flight' AS list,
         coalesce(from_json(json_extract(body, '$.in_flight_queries'), '["json"]'), []) AS items FROM l
  UNION ALL
  SELECT listing_id, coordinator, 'completed' AS list,
         coalesce(from_json(json_extract(body, '$.completed_queries'), '["json"]'), []) AS items FROM l),
e AS (
  SELECT listing_id, coordinator, list, (generate_subscripts(items, 1) - 1)::INT AS position, unnest(items) AS entry
  FROM lists)
SELECT listing_id, list, position, entry->>'$.query_id' AS query_id,
       'http://' || coordinator || ':25000/query_profile?query_id=' || (entry->>'$.query_id') AS url
FROM e
