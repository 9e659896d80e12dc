, arrivals AS (
  SELECT record_id, agent_id, execution_status, duration_ms, min(ingested_at) AS arrived
  FROM tagged WHERE len(dq_failed_rules) = 0 GROUP BY ALL
), held AS (
  SELECT as_of, a.*, row_number() OVER w AS place, count(*) OVER (PARTITION BY as_of, agent_id) AS n
  FROM (SELECT DISTINCT ingested_at AS as_of FROM runlog_raw) JOIN arrivals a ON arrived <= as_of
  WINDOW w AS (PARTITION BY as_of, agent_id ORDER BY duration_ms)
), agg AS (
  SELECT as_of, agent_id, count(*) AS total_runs, count_if(execution_status = 'success') AS s, sum(duration_ms) AS d,
    max(CASE WHEN place = (95 * n + 99) // 100 THEN duration_ms END) AS p95_duration_ms, max(duration_ms) AS max_duration_ms
  FROM held GROUP BY as_of, agent_id
)
SELECT as_of, agent_id, total_runs, CAST(s AS BIGINT) AS success_runs,
  ((200 * s + total_runs) // (2 * total_runs)) / 100 AS success_rate,
  ((200 * d + total_runs) // (2 * total_runs)) / 100 AS avg_duration_ms, p95_duration_ms, max_duration_ms
FROM agg
