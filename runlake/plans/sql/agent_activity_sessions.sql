, rec AS (SELECT agent_id, started_at, execution_status FROM valid_records WHERE started_at IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN lag(started_at) OVER w IS NULL
                   OR epoch_us(started_at) - epoch_us(lag(started_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new_session
  FROM rec WINDOW w AS (PARTITION BY agent_id ORDER BY started_at)
), numbered AS (
  SELECT *, sum(new_session) OVER (PARTITION BY agent_id ORDER BY started_at ROWS UNBOUNDED PRECEDING) AS s
  FROM marked
)
SELECT agent_id, min(started_at) AS session_start, max(started_at) AS session_end, CAST(count(*) AS BIGINT) AS runs,
  CAST(count_if(execution_status IN ('failed', 'timeout')) AS BIGINT) AS failures
FROM numbered GROUP BY agent_id, s
