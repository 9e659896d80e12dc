, rec AS (
  SELECT v.*, CAST(timezone('UTC', v.started_at) AS DATE) AS run_date,
    CASE WHEN json_type(p.jo, '$.tokens_in') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(p.jo, '$.tokens_in') AS BIGINT) END AS tokens_in,
    CASE WHEN json_type(p.jo, '$.tokens_out') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(p.jo, '$.tokens_out') AS BIGINT) END AS tokens_out
  FROM valid_records v JOIN (SELECT DISTINCT record_id, jo FROM parsed) p USING (record_id)
), agg AS (
  SELECT agent_id, run_date, count(*) AS runs, count_if(execution_status = 'success') AS success_runs,
    sum(tokens_in) AS tokens_in, sum(tokens_out) AS tokens_out,
    sum(coalesce(tokens_in, 0) + coalesce(tokens_out, 0)) AS tokens
  FROM rec GROUP BY agent_id, run_date
)
SELECT agent_id, run_date, CAST(runs AS BIGINT) AS runs, CAST(success_runs AS BIGINT) AS success_runs,
  CAST(tokens_in AS DECIMAL(38,0)) AS tokens_in, CAST(tokens_out AS DECIMAL(38,0)) AS tokens_out,
  CASE WHEN success_runs > 0 THEN ((200 * tokens + success_runs) // (2 * success_runs)) / 100 END AS tokens_per_success
FROM agg
