-- Shared views for the DuckDB check queries: raw lines parsed as the payload schema, keyed,
-- tagged with the failed rules, and the valid records (one per record_id).
WITH lines AS (
  SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS js FROM runlog_raw
), objects AS (
  SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS jo FROM lines
), parsed AS (
  SELECT
    CASE json_type(jo, '$.agent')
      WHEN 'VARCHAR' THEN json_extract_string(jo, '$.agent')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.agent') AS VARCHAR) END AS agent_id,
    CASE json_type(jo, '$.status')
      WHEN 'VARCHAR' THEN json_extract_string(jo, '$.status')
      WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.status') AS VARCHAR) END AS execution_status,
    CASE WHEN json_type(jo, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(jo, '$.duration_ms') AS INTEGER) END AS duration_ms,
    CASE WHEN json_type(jo, '$.started_at') = 'VARCHAR'
      THEN TRY_CAST(json_extract_string(jo, '$.started_at') AS TIMESTAMPTZ) END AS started_at,
    raw_payload, source_file, ingested_at, source_system,
    sha256(source_file || '||' || raw_payload) AS record_id, jo
  FROM objects
), tagged AS (
  SELECT *,
    list_filter([
      CASE WHEN agent_id IS NULL THEN 'valid_json' END,
      CASE WHEN agent_id IS NULL OR trim(agent_id, ' ') = '' THEN 'agent_id_present' END,
      CASE WHEN execution_status IS NULL OR execution_status NOT IN ('success', 'failed', 'timeout')
           THEN 'status_in_vocabulary' END,
      CASE WHEN duration_ms IS NULL OR duration_ms < 0 THEN 'duration_non_negative' END
    ], lambda x: x IS NOT NULL) AS dq_failed_rules
  FROM parsed
), valid_records AS (
  SELECT DISTINCT record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, started_at
  FROM tagged WHERE len(dq_failed_rules) = 0
)
