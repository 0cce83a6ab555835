-- Scan log lines that are not clean six-field records, with the first failing check.
WITH l AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS line FROM scan_logs),
f AS (
  SELECT log_file, line_no, line,
         regexp_extract_all(replace(line, ',', chr(9)) || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1) AS raw
  FROM l),
v AS (
  SELECT *, list_transform(raw, lambda x: CASE WHEN x = '' THEN NULL WHEN x LIKE '"%"' AND length(x) >= 2
                                               THEN replace(x[2:-2], '""', '"') ELSE x END) AS fv
  FROM f)
SELECT log_file, line_no,
  CASE WHEN regexp_full_match(line, '[ \t\n\r\f\v]*') THEN 'blank'
       WHEN len(raw) <> 6 THEN 'field_count'
       WHEN NOT coalesce(regexp_full_match(fv[1], '[0-9a-fA-F]{32}'), false) THEN 'md5'
       WHEN NOT coalesce(regexp_full_match(fv[2], '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}Z?'), false)
            OR TRY_STRPTIME(regexp_replace(replace(fv[2], 'T', ' '), 'Z$', ''), '%Y-%m-%d %H:%M:%S') IS NULL THEN 'timestamp'
       WHEN NOT coalesce(fv[3] IN ('clean', 'infected', 'suspicious', 'error', 'timeout'), false) THEN 'scan_result'
       WHEN NOT coalesce(regexp_full_match(fv[5], '[0-9]+'), false) THEN 'file_size' END AS reason,
  line
FROM v WHERE reason IS NOT NULL
