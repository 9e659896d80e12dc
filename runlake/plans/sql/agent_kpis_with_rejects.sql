, rec AS (SELECT DISTINCT record_id, agent_id, len(dq_failed_rules) = 0 AS ok FROM tagged WHERE agent_id IS NOT NULL)
SELECT agent_id, CAST(count_if(ok) AS BIGINT) AS valid_runs, CAST(count_if(NOT ok) AS BIGINT) AS rejected_runs,
  count_if(NOT ok) / count(*) AS reject_rate
FROM rec GROUP BY agent_id
