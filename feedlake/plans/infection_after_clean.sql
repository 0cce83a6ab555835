-- reads: scan_records
WITH s AS (SELECT md5l AS md5, scan_result, scan_time, scanner FROM scan_records
           WHERE md5l IS NOT NULL AND scan_time IS NOT NULL AND scan_result IN ('clean', 'infected')),
fi AS (SELECT md5, min(scan_time) AS first_infected FROM s WHERE scan_result = 'infected' GROUP BY md5)
SELECT s.md5, min(s.scan_time) FILTER (WHERE s.scan_result = 'clean' AND s.scan_time < fi.first_infected) AS first_clean,
       count(*) FILTER (WHERE s.scan_result = 'clean' AND s.scan_time < fi.first_infected)::BIGINT AS n_clean_before,
       fi.first_infected,
       min(s.scanner) FILTER (WHERE s.scan_result = 'infected' AND s.scan_time = fi.first_infected) AS scanner
FROM s JOIN fi USING (md5) GROUP BY s.md5, fi.first_infected
HAVING count(*) FILTER (WHERE s.scan_result = 'clean' AND s.scan_time < fi.first_infected) > 0
