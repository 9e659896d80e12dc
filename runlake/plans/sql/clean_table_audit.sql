, due AS (SELECT DISTINCT source_file, record_id FROM valid_records),
again AS (
  SELECT c.source_file, c.record_id, c.record_id IS DISTINCT FROM sha256(c.source_file || '||' || c.raw_payload)
    OR c.agent_id IS DISTINCT FROM CASE json_type(js, '$.agent') WHEN 'VARCHAR' THEN json_extract_string(js, '$.agent')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(js, '$.agent') AS VARCHAR) END
    OR c.execution_status IS DISTINCT FROM CASE json_type(js, '$.status') WHEN 'VARCHAR' THEN json_extract_string(js, '$.status')
      WHEN 'NULL' THEN NULL ELSE CAST(json_extract(js, '$.status') AS VARCHAR) END
    OR c.duration_ms IS DISTINCT FROM CASE WHEN json_type(js, '$.duration_ms') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract_string(js, '$.duration_ms') AS INTEGER) END AS altered
  FROM (SELECT *, CASE WHEN json_valid(raw_payload) THEN raw_payload END AS js FROM runlog_clean) c
), held AS (SELECT DISTINCT source_file, record_id FROM again),
files AS (SELECT source_file FROM runlog_raw UNION SELECT source_file FROM runlog_clean)
SELECT source_file,
  (SELECT count(*) FROM due d WHERE d.source_file = f.source_file) AS expected_records,
  (SELECT count(*) FROM held h WHERE h.source_file = f.source_file) AS stored_records,
  (SELECT count(*) FROM (FROM due EXCEPT FROM held) m WHERE m.source_file = f.source_file) AS missing_records,
  (SELECT count(*) FROM (FROM held EXCEPT FROM due) m WHERE m.source_file = f.source_file) AS surplus_records,
  (SELECT count(*) FROM again a WHERE a.source_file = f.source_file)
    - (SELECT count(*) FROM held h WHERE h.source_file = f.source_file) AS repeated_rows,
  (SELECT count(*) FROM again a WHERE a.source_file = f.source_file AND altered) AS altered_rows
FROM files f
