SELECT agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at FROM parsed
