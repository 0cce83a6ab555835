-- reads: scan_records
WITH lines AS (
  SELECT split(log_file, '/')[-3] AS scanner, TRY_CAST(split(log_file, '/')[-2] AS DATE) AS log_date, count(*)::BIGINT AS n_lines
  FROM scan_logs GROUP BY ALL),
recs AS (
  SELECT scanner, TRY_CAST(split(log_file, '/')[-2] AS DATE) AS log_date, count(*)::BIGINT AS n_records,
         count(*) FILTER (WHERE scan_result = 'infected')::BIGINT AS n_infected,
         count(*) FILTER (WHERE CAST(scan_time AS DATE) < TRY_CAST(split(log_file, '/')[-2] AS DATE))::BIGINT AS n_late
  FROM scan_records GROUP BY ALL)
SELECT l.scanner, l.log_date, l.n_lines, coalesce(r.n_records, 0)::BIGINT AS n_records,
       coalesce(r.n_infected, 0)::BIGINT AS n_infected, coalesce(r.n_late, 0)::BIGINT AS n_late
FROM lines l LEFT JOIN recs r ON l.scanner IS NOT DISTINCT FROM r.scanner AND l.log_date IS NOT DISTINCT FROM r.log_date
