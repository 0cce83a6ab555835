-- reads: scan_records
SELECT CAST(scan_time AS DATE) AS scan_date, count(*)::BIGINT AS n_rows FROM scan_records GROUP BY 1
