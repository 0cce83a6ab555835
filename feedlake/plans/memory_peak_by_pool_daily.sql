-- reads: history_latest_records
WITH r AS (
  SELECT pool, CAST(timezone('UTC', start_time) AS DATE) AS day,
    CASE WHEN regexp_full_match(attributes->>'$.memory_per_node_peak', '[0-9]+')
         THEN TRY_CAST(attributes->>'$.memory_per_node_peak' AS BIGINT) END AS peak,
    CASE WHEN regexp_full_match(attributes->>'$.estimated_per_node_peak_memory', '[0-9]+')
         THEN TRY_CAST(attributes->>'$.estimated_per_node_peak_memory' AS BIGINT) END AS est
  FROM history_latest_records WHERE start_time IS NOT NULL)
SELECT pool, day, count(*)::BIGINT AS n, count(peak)::BIGINT AS n_measured, max(peak) AS max_peak_bytes,
       avg(peak) AS avg_peak_bytes, avg(est) AS avg_estimate_bytes
FROM r GROUP BY ALL
