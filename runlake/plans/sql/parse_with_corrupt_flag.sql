SELECT agent_id, execution_status, duration_ms,
  CASE WHEN trim(raw_payload) <> '' AND NOT json_valid(raw_payload) THEN raw_payload END AS corrupt_record,
  raw_payload, source_file, ingested_at
FROM parsed
