-- reads: scan_records
SELECT md5l AS md5, count(*)::BIGINT AS n_scans, list_sort(list_distinct(list(scan_result))) AS results,
       min(scan_time) AS first_scan, max(scan_time) AS last_scan
FROM scan_records WHERE md5l IS NOT NULL GROUP BY md5l
HAVING count(DISTINCT scan_result) >= 2
