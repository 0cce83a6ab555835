-- reads: profile_metrics_load
WITH f AS (
  SELECT m.*, p.fetched_at FROM profile_metrics_load m JOIN query_profiles p USING (fetch_id)
  WHERE m.query_id IS NOT NULL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn,
         count(*) OVER (PARTITION BY query_id) AS n_fetches
  FROM f)
SELECT query_id, fetch_id, fetched_at, n_fetches::BIGINT AS n_fetches, session_id, query_submitted,
       planning_finished, ready_to_start_on_backends, first_row_fetched, clientfetchwaittimer, rowmaterializationtimer
FROM r WHERE rn = 1
