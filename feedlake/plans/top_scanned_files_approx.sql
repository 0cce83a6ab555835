-- reads: scan_records
SELECT row_number() OVER (ORDER BY n_est DESC, md5 ASC)::INT AS rank, md5, n_est FROM (
  SELECT md5l AS md5, count(*)::BIGINT AS n_est FROM scan_records WHERE md5l IS NOT NULL GROUP BY md5l
  ORDER BY n_est DESC, md5 ASC LIMIT 20)
