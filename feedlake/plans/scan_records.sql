-- reads: scan_log_load
SELECT *, lower(md5) AS md5l,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?')
            THEN TRY_STRPTIME(regexp_replace(replace("timestamp", 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') END AS scan_time,
       split(log_file, '/')[-3] AS scanner
FROM scan_log_load
