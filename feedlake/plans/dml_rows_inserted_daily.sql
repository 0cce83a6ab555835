-- reads: history_latest_records
SELECT database, CAST(timezone('UTC', start_time) AS DATE) AS day, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE query_state = 'EXCEPTION')::BIGINT AS n_failed,
       coalesce(sum(CASE WHEN regexp_full_match(attributes->>'$.rows_inserted', '[0-9]+')
                         THEN TRY_CAST(attributes->>'$.rows_inserted' AS BIGINT) END), 0)::BIGINT AS rows_inserted,
       coalesce(sum(CASE WHEN regexp_full_match(attributes->>'$.hdfs_bytes_written', '[0-9]+')
                         THEN TRY_CAST(attributes->>'$.hdfs_bytes_written' AS BIGINT) END), 0)::BIGINT AS bytes_written
FROM history_latest_records WHERE query_type = 'DML' AND start_time IS NOT NULL
GROUP BY ALL
