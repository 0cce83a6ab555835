-- Scan log lines as white-space-delimited fields, empty fields vanishing.
WITH l AS (
  SELECT log_file, line_no, trim(regexp_replace(replace(line, ',', ' '), '[ \t\n\r\f\v]+', ' ', 'g')) AS line FROM scan_logs),
f AS (
  SELECT log_file, line_no,
         list_transform(regexp_extract_all(line || ' ', '("(?:[^"]|"")*"|[^ ]*) ', 1), lambda x:
           CASE WHEN x = '' THEN NULL WHEN x LIKE '"%"' AND length(x) >= 2 THEN replace(x[2:-2], '""', '"') ELSE x END) AS v
  FROM l WHERE line <> '')
SELECT log_file, line_no, v[1] AS md5, v[2] AS "timestamp", v[3] AS scan_result, v[4] AS verdict,
       v[5] AS file_size, v[6] AS file_type
FROM f
