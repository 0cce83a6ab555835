-- The chosen record per query id, with its attributes object, computed by DuckDB from the raw feeds.
WITH usable AS (
  SELECT fetched_at, body FROM history_responses
  WHERE http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.queries') = 'ARRAY'),
resp AS (
  SELECT fetched_at AS last_seen, unnest(from_json(json_extract(body, '$.queries'), '["json"]')) AS rec
  FROM usable),
lines AS (
  SELECT CASE WHEN json_type(line) = 'OBJECT' THEN [line::json]
              WHEN json_type(line) = 'ARRAY' THEN from_json(line::json, '["json"]') END AS els
  FROM history_dumps WHERE json_valid(line)),
dump AS (SELECT NULL::TIMESTAMPTZ AS last_seen, unnest(els) AS rec FROM lines),
recs AS (SELECT * FROM resp UNION ALL SELECT * FROM dump),
flat AS (
  SELECT rec->>'$.queryId' AS query_id, rec->>'$.queryType' AS query_type,
    rec->>'$.queryState' AS query_state, rec->>'$.user' AS "user", rec->>'$.database' AS database,
    rec->>'$.coordinator.hostId' AS coordinator_host, rec->>'$.attributes.pool' AS pool,
    TRY_CAST(rec->>'$.startTime' AS TIMESTAMPTZ) AS start_time,
    TRY_CAST(rec->>'$.endTime' AS TIMESTAMPTZ) AS end_time,
    TRY_CAST(rec->>'$.durationMillis' AS BIGINT) AS duration_ms,
    CASE WHEN regexp_full_match(rec->>'$.rowsProduced', '-?[0-9]+')
         THEN TRY_CAST(rec->>'$.rowsProduced' AS BIGINT) END AS rows_produced,
    rec->>'$.statement' AS statement, rec->>'$.attributes.network_address' AS network_address,
    last_seen, (rec->>'$.endTime') IS NOT NULL AS has_end, rec->'$.attributes' AS attributes
  FROM recs WHERE json_type(rec) = 'OBJECT'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY has_end DESC, last_seen DESC NULLS LAST,
    query_type DESC NULLS LAST, query_state DESC NULLS LAST, "user" DESC NULLS LAST,
    database DESC NULLS LAST, coordinator_host DESC NULLS LAST, pool DESC NULLS LAST,
    start_time DESC NULLS LAST, end_time DESC NULLS LAST, duration_ms DESC NULLS LAST,
    rows_produced DESC NULLS LAST, statement DESC NULLS LAST, network_address DESC NULLS LAST) AS rn
  FROM flat WHERE query_id IS NOT NULL)
SELECT query_id, query_type, query_state, "user", database, coordinator_host, pool, start_time,
       end_time, duration_ms, rows_produced, statement, network_address, last_seen, attributes
FROM ranked WHERE rn = 1
