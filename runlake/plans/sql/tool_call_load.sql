, rec AS (
  SELECT v.*, CAST(timezone('UTC', v.started_at) AS DATE) AS run_date,
    CASE WHEN json_type(p.jo, '$.tool_calls') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(p.jo, '$.tool_calls') AS INTEGER) END AS calls
  FROM valid_records v JOIN (SELECT DISTINCT record_id, jo FROM parsed) p USING (record_id)
), limits AS (
  SELECT agent_id, run_date, quantile_disc(duration_ms, 0.95) AS p95
  FROM rec WHERE calls IS NOT NULL GROUP BY agent_id, run_date
)
SELECT r.agent_id, r.run_date, count(*) AS runs, CAST(sum(calls) AS BIGINT) AS tool_calls, avg(calls) AS avg_tool_calls,
  avg(duration_ms) AS avg_duration_ms, any_value(p95) AS p95_duration_ms,
  count_if(duration_ms >= p95) AS tail_runs, avg(calls) FILTER (duration_ms >= p95) AS tail_avg_tool_calls
FROM rec r JOIN limits l ON r.agent_id = l.agent_id AND r.run_date IS NOT DISTINCT FROM l.run_date
WHERE calls IS NOT NULL GROUP BY r.agent_id, r.run_date
