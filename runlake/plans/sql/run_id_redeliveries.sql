, runs AS (
  SELECT *, CASE json_type(jo, '$.run_id')
      WHEN 'VARCHAR' THEN json_extract_string(jo, '$.run_id')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.run_id') AS VARCHAR) END AS run_id
  FROM tagged
)
SELECT run_id, count(DISTINCT raw_payload) AS lines, count(DISTINCT source_file) AS files,
  count(DISTINCT CASE WHEN len(dq_failed_rules) = 0 THEN record_id END) AS counted_records,
  count(DISTINCT {'a': agent_id, 's': execution_status, 'd': duration_ms}) AS outcomes
FROM runs WHERE run_id <> '' GROUP BY run_id HAVING count(DISTINCT raw_payload) >= 2
