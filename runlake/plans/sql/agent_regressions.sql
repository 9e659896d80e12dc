, rec AS (
  SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS d FROM valid_records
), recent AS (
  SELECT agent_id, count(*) AS n, avg(CAST(execution_status = 'success' AS INT)) AS rate, quantile_disc(duration_ms, 0.95) AS p95
  FROM rec WHERE d BETWEEN DATE '2026-10-25' AND DATE '2026-10-31' GROUP BY agent_id
), earlier AS (
  SELECT agent_id, count(*) AS n, avg(CAST(execution_status = 'success' AS INT)) AS rate, quantile_disc(duration_ms, 0.95) AS p95
  FROM rec WHERE d BETWEEN DATE '2026-09-27' AND DATE '2026-10-24' GROUP BY agent_id
)
SELECT agent_id, r.n AS recent_runs, e.n AS earlier_runs, r.rate AS recent_success_rate, e.rate AS earlier_success_rate,
  r.rate - e.rate AS success_rate_change, r.p95 AS recent_p95_ms, e.p95 AS earlier_p95_ms, r.p95 / nullif(e.p95, 0) AS p95_ratio
FROM recent r JOIN earlier e USING (agent_id)
