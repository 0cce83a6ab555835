-- Comma- or tab-delimited scan log lines as six string columns.
WITH l AS (SELECT log_file, line_no, regexp_replace(line, '\r$', '') AS line FROM scan_logs),
k AS (SELECT log_file, line_no, replace(line, ',', chr(9)) AS line FROM l WHERE NOT regexp_full_match(line, '[ \t\n\r\f\v]*')),
f AS (
  SELECT log_file, line_no,
         list_transform(regexp_extract_all(line || chr(9), '("(?:[^"]|"")*"|[^\t]*)\t', 1), lambda x:
           CASE WHEN x = '' THEN NULL WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM k)
SELECT log_file, line_no, v[1] AS md5, v[2] AS "timestamp", v[3] AS scan_result, v[4] AS verdict,
       v[5] AS file_size, v[6] AS file_type
FROM f
