SELECT agent_id, execution_status, duration_ms,
  NOT list_contains(dq_failed_rules, 'valid_json') AS valid_json,
  NOT list_contains(dq_failed_rules, 'agent_id_present') AS agent_id_present,
  NOT list_contains(dq_failed_rules, 'status_in_vocabulary') AS status_in_vocabulary,
  NOT list_contains(dq_failed_rules, 'duration_non_negative') AS duration_non_negative,
  len(dq_failed_rules) = 0 AS all_pass,
  raw_payload, source_file, ingested_at
FROM tagged
