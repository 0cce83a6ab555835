-- reads: scan_records
SELECT md5l AS md5, count(*)::BIGINT AS n_scans, count(DISTINCT scanner)::BIGINT AS n_scanners,
       min(scan_time) AS first_seen, max(scan_time) AS last_seen, coalesce(bool_or(scan_result = 'infected'), false) AS ever_infected
FROM scan_records WHERE md5l IS NOT NULL GROUP BY md5l
