, ranked AS (
  SELECT *, row_number() OVER (ORDER BY duration_ms) AS r, count(*) OVER () AS n FROM valid_records
), agg AS (
  SELECT count(DISTINCT agent_id) AS agents, count(*) AS total_runs, count_if(execution_status = 'success') AS s,
    sum(duration_ms) AS d, max(duration_ms) AS max_duration_ms,
    max(CASE WHEN r = (95 * n + 99) // 100 THEN duration_ms END) AS p95_duration_ms
  FROM ranked
)
SELECT CAST(agents AS BIGINT) AS agents, CAST(total_runs AS BIGINT) AS total_runs, CAST(s AS BIGINT) AS success_runs,
  ((200 * s + total_runs) // (2 * total_runs)) / 100 AS success_rate,
  ((200 * d + total_runs) // (2 * total_runs)) / 100 AS avg_duration_ms,
  p95_duration_ms, max_duration_ms
FROM agg
