-- reads: history_latest_state
SELECT "user", count(*)::BIGINT AS n, count(*) FILTER (WHERE query_state = 'EXCEPTION')::BIGINT AS n_exception,
       (count(*) FILTER (WHERE query_state = 'EXCEPTION'))::DOUBLE / count(*) AS failure_rate
FROM history_latest_state WHERE "user" IS NOT NULL AND query_state IN ('FINISHED', 'EXCEPTION')
GROUP BY ALL
