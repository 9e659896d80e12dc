, rec AS (
  SELECT v.*, CASE json_type(p.jo, '$.model') WHEN 'VARCHAR' THEN json_extract_string(p.jo, '$.model')
                 WHEN 'NULL' THEN NULL ELSE CAST(json_extract(p.jo, '$.model') AS VARCHAR) END AS model
  FROM valid_records v JOIN (SELECT DISTINCT record_id, jo FROM parsed) p USING (record_id)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY agent_id, model ORDER BY duration_ms) AS r,
    count(*) OVER (PARTITION BY agent_id, model) AS n
  FROM rec
), agg AS (
  SELECT agent_id, model, count(*) AS t, count_if(execution_status = 'success') AS s,
    sum(duration_ms) AS d, max(duration_ms) AS max_duration_ms,
    max(CASE WHEN r = (95 * n + 99) // 100 THEN duration_ms END) AS p95_duration_ms
  FROM ranked GROUP BY agent_id, model
)
SELECT agent_id, model, CAST(t AS BIGINT) AS total_runs, CAST(s AS BIGINT) AS success_runs,
  ((200 * s + t) // (2 * t)) / 100 AS success_rate, ((200 * d + t) // (2 * t)) / 100 AS avg_duration_ms,
  p95_duration_ms, max_duration_ms
FROM agg
