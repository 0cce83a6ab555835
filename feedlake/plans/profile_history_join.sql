-- reads: history_latest_state, profile_metrics_upsert
SELECT h.query_id, h."user", h.pool, h.query_type, h.duration_ms, p.planning_finished AS planning_ms,
       p.first_row_fetched AS first_row_ms,
       CASE WHEN h.duration_ms <> 0 THEN p.planning_finished / h.duration_ms END AS planning_share
FROM history_latest_state h JOIN profile_metrics_upsert p USING (query_id)
