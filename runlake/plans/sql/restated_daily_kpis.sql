, arrivals AS (
  SELECT record_id, agent_id, execution_status, CAST(timezone('UTC', started_at) AS DATE) AS run_date, min(ingested_at) AS arrived
  FROM tagged WHERE len(dq_failed_rules) = 0 AND started_at IS NOT NULL
  GROUP BY ALL
), published AS (
  SELECT run_date, (SELECT min(ingested_at) FROM runlog_raw
                    WHERE timezone('UTC', ingested_at) >= CAST(run_date + 1 AS TIMESTAMP)) AS published_at
  FROM (SELECT DISTINCT run_date FROM arrivals)
)
SELECT agent_id, run_date, published_at,
  CASE WHEN published_at IS NOT NULL THEN count_if(arrived <= published_at) END AS published_runs,
  CASE WHEN published_at IS NOT NULL
       THEN count_if(arrived <= published_at AND execution_status = 'success') END AS published_success_runs,
  count(*) AS current_runs, count_if(execution_status = 'success') AS current_success_runs, max(arrived) AS settled_at
FROM arrivals JOIN published USING (run_date)
GROUP BY agent_id, run_date, published_at
