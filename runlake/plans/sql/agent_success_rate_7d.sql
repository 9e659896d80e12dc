, daily AS (
  SELECT agent_id, CAST(timezone('UTC', started_at) AS DATE) AS run_date,
    count(*) AS runs, count_if(execution_status = 'success') AS succ
  FROM valid_records WHERE started_at IS NOT NULL GROUP BY ALL
), win AS (
  SELECT agent_id, run_date,
    sum(runs) OVER w AS runs_7d, sum(succ) OVER w AS success_7d
  FROM daily
  WINDOW w AS (PARTITION BY agent_id ORDER BY run_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
)
SELECT agent_id, run_date, CAST(runs_7d AS BIGINT) AS runs_7d, CAST(success_7d AS BIGINT) AS success_7d,
  ((200 * success_7d + runs_7d) // (2 * runs_7d)) / 100 AS success_rate_7d
FROM win
