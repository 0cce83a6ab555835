-- reads: history_latest_records
WITH r AS (
  SELECT database,
    CASE WHEN regexp_full_match(attributes->>'$.hdfs_bytes_read', '[0-9]+') THEN TRY_CAST(attributes->>'$.hdfs_bytes_read' AS BIGINT) END AS rd,
    CASE WHEN regexp_full_match(attributes->>'$.hdfs_bytes_read_local', '[0-9]+') THEN TRY_CAST(attributes->>'$.hdfs_bytes_read_local' AS BIGINT) END AS lo,
    CASE WHEN regexp_full_match(attributes->>'$.hdfs_bytes_read_remote', '[0-9]+') THEN TRY_CAST(attributes->>'$.hdfs_bytes_read_remote' AS BIGINT) END AS re,
    CASE WHEN regexp_full_match(attributes->>'$.hdfs_bytes_read_from_cache', '[0-9]+') THEN TRY_CAST(attributes->>'$.hdfs_bytes_read_from_cache' AS BIGINT) END AS ca
  FROM history_latest_records)
SELECT database, count(rd)::BIGINT AS n_queries, coalesce(sum(rd), 0)::BIGINT AS bytes_read,
       coalesce(sum(lo), 0)::BIGINT AS bytes_local, coalesce(sum(re), 0)::BIGINT AS bytes_remote,
       coalesce(sum(ca), 0)::BIGINT AS bytes_cache,
       CASE WHEN coalesce(sum(rd), 0) <> 0 THEN coalesce(sum(lo), 0)::DOUBLE / sum(rd) END AS local_share
FROM r GROUP BY database
