-- reads: history_latest_records
SELECT pool, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE contains(lower(attributes->>'$.admission_result'), 'queued'))::BIGINT AS n_queued,
       (count(*) FILTER (WHERE contains(lower(attributes->>'$.admission_result'), 'queued')))::DOUBLE / count(*) AS queued_share,
       avg(CASE WHEN regexp_full_match(attributes->>'$.planning_wait_time', '[0-9]+')
                THEN TRY_CAST(attributes->>'$.planning_wait_time' AS BIGINT) END) AS avg_planning_wait_ms
FROM history_latest_records GROUP BY pool
