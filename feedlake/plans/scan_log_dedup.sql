-- reads: scan_records
SELECT md5l AS md5, "timestamp", scan_result, verdict, file_size, file_type, count(*)::BIGINT AS n_copies,
       arg_min(log_file, (log_file, line_no)) AS first_file, arg_min(line_no, (log_file, line_no)) AS first_line_no
FROM scan_records GROUP BY md5l, "timestamp", scan_result, verdict, file_size, file_type
