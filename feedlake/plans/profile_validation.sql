-- Every reason a fetched profile cannot give a complete timing row.
WITH found AS (
  SELECT fetch_id, http_status,
    [regexp_extract_all(body, 'Query \(id=([^\r\n]+?)\)', 1)[-1],
     regexp_extract_all(body, 'Session ID: ([^\r\n]+)', 1)[-1],
     regexp_extract_all(body, 'Query submitted: ([^\r\n]+?) \(', 1)[-1],
     regexp_extract_all(body, 'Planning finished: ([^\r\n]+?) \(', 1)[-1],
     regexp_extract_all(body, 'Ready to start on [0-9]+ backends: ([^\r\n]+?) \(', 1)[-1],
     regexp_extract_all(body, 'First row fetched: ([^\r\n]+?) \(', 1)[-1],
     regexp_extract_all(body, 'ClientFetchWaitTimer: ([^\r\n]+)', 1)[-1],
     regexp_extract_all(body, 'RowMaterializationTimer: ([^\r\n]+)', 1)[-1]] AS v
  FROM query_profiles),
names AS (
  SELECT unnest(['query_id', 'session_id', 'query_submitted', 'planning_finished', 'ready_to_start_on_backends',
                 'first_row_fetched', 'clientfetchwaittimer', 'rowmaterializationtimer']) AS field,
         unnest(range(1, 9)) AS i),
units AS (
  SELECT fetch_id, NULL::VARCHAR AS field,
         CASE WHEN http_status <> 200 THEN 'http_status' ELSE 'no_match' END AS reason, NULL::VARCHAR AS raw_value
  FROM found WHERE http_status <> 200 OR len(list_filter(v, lambda x: x IS NOT NULL)) = 0),
fields AS (
  SELECT f.fetch_id, n.field,
         CASE WHEN f.v[n.i] IS NULL THEN 'missing'
              WHEN n.i > 2 AND NOT regexp_full_match(f.v[n.i], '0|([0-9]+(\.[0-9]+)?(ms|us|ns|h|m|s))+') THEN 'unparsable' END AS reason,
         f.v[n.i] AS raw
  FROM found f, names n
  WHERE f.http_status = 200 AND len(list_filter(f.v, lambda x: x IS NOT NULL)) > 0)
SELECT * FROM units
UNION ALL
SELECT fetch_id, field, reason, CASE WHEN reason = 'unparsable' THEN raw END AS raw_value FROM fields WHERE reason IS NOT NULL
