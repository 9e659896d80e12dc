, ranked AS (
  SELECT agent_id, duration_ms,
    row_number() OVER (PARTITION BY agent_id ORDER BY duration_ms) AS r,
    count(*) OVER (PARTITION BY agent_id) AS n
  FROM valid_records
)
SELECT agent_id, CAST(n AS BIGINT) AS total_runs, duration_ms AS p95_duration_ms
FROM ranked WHERE r = (95 * n + 99) // 100
