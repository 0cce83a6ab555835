-- reads: scan_records
SELECT CAST(scan_time AS DATE) AS day, scan_result, verdict, count(*)::BIGINT AS n,
       count(DISTINCT md5l)::BIGINT AS n_files
FROM scan_records WHERE scan_time IS NOT NULL GROUP BY ALL
