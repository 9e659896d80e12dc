, runs AS (
  SELECT *, coalesce(nullif(CASE json_type(jo, '$.run_id')
      WHEN 'VARCHAR' THEN json_extract_string(jo, '$.run_id')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.run_id') AS VARCHAR) END, ''), record_id) AS run_key
  FROM tagged WHERE len(dq_failed_rules) = 0
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_key ORDER BY ingested_at DESC, record_id DESC) AS place FROM runs
)
SELECT run_key, record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at, deliveries
FROM ranked JOIN (SELECT run_key, count(DISTINCT record_id) AS deliveries FROM runs GROUP BY run_key) USING (run_key)
WHERE place = 1
