SELECT agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at, record_id
FROM tagged WHERE len(dq_failed_rules) = 0
