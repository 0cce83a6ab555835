-- reads: history_latest_records
WITH r AS (
  SELECT pool, lower(trim(attributes->>'$.oom')) = 'true' AS oom,
         CASE WHEN regexp_full_match(attributes->>'$.memory_spilled', '[0-9]+')
              THEN TRY_CAST(attributes->>'$.memory_spilled' AS BIGINT) END AS spilled
  FROM history_latest_records)
SELECT pool, count(*)::BIGINT AS n, count(*) FILTER (WHERE oom)::BIGINT AS n_oom,
       count(*) FILTER (WHERE spilled > 0)::BIGINT AS n_spilled,
       coalesce(sum(spilled) FILTER (WHERE spilled > 0), 0)::BIGINT AS spilled_bytes
FROM r GROUP BY pool
