, rec AS (
  SELECT DISTINCT record_id, agent_id, execution_status FROM tagged
  WHERE agent_id IS NOT NULL
    AND (execution_status IS NULL OR execution_status NOT IN ('success', 'failed', 'timeout'))
)
SELECT execution_status, CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT agent_id) AS BIGINT) AS agents
FROM rec GROUP BY execution_status
