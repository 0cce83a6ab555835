-- reads: scan_records
WITH s AS (SELECT file_type, CASE WHEN regexp_full_match(file_size, '[0-9]+') THEN TRY_CAST(file_size AS BIGINT) END AS size FROM scan_records)
SELECT file_type, count(*)::BIGINT AS n, count(size)::BIGINT AS n_sized, coalesce(sum(size), 0)::BIGINT AS total_bytes,
       avg(size) AS avg_bytes, max(size) AS max_bytes
FROM s GROUP BY file_type
