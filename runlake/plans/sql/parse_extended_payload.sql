, ext AS (
  SELECT *,
    CASE json_type(jo, '$.run_id') WHEN 'VARCHAR' THEN json_extract_string(jo, '$.run_id') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.run_id') AS VARCHAR) END AS run_id,
    CASE json_type(jo, '$.model') WHEN 'VARCHAR' THEN json_extract_string(jo, '$.model') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.model') AS VARCHAR) END AS model,
    CASE json_type(jo, '$.error') WHEN 'VARCHAR' THEN json_extract_string(jo, '$.error') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.error') AS VARCHAR) END AS error,
    CASE WHEN json_type(jo, '$.tokens_in') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(jo, '$.tokens_in') AS BIGINT) END AS tokens_in,
    CASE WHEN json_type(jo, '$.tokens_out') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(jo, '$.tokens_out') AS BIGINT) END AS tokens_out,
    CASE WHEN json_type(jo, '$.tool_calls') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(jo, '$.tool_calls') AS INTEGER) END AS tool_calls
  FROM parsed
)
SELECT agent_id, execution_status, duration_ms, run_id, started_at, model, tokens_in, tokens_out, tool_calls, error,
  source_file, ingested_at
FROM ext
