, rules(rule_name) AS (
  VALUES ('valid_json'), ('agent_id_present'), ('status_in_vocabulary'), ('duration_non_negative')
)
SELECT r.rule_name,
  CAST((SELECT count(*) FROM tagged t WHERE list_contains(t.dq_failed_rules, r.rule_name)) AS BIGINT) AS failures
FROM rules r
