, per AS (
  SELECT agent_id, count_if(execution_status IN ('failed', 'timeout')) AS failures, count(*) AS total_runs
  FROM valid_records GROUP BY agent_id
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, agent_id COLLATE "binary") AS INTEGER) AS rank,
  agent_id, CAST(failures AS BIGINT) AS failures, CAST(total_runs AS BIGINT) AS total_runs
FROM per ORDER BY failures DESC, agent_id LIMIT 10
