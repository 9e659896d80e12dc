, spans AS (
  SELECT epoch_us(started_at) AS s, epoch_us(started_at) + CAST(duration_ms AS BIGINT) * 1000 AS e
  FROM valid_records WHERE started_at IS NOT NULL AND duration_ms > 0
), parts AS (
  SELECT h, greatest(s, h) AS a, least(e, h + 3600000000) AS b
  FROM (SELECT s, e, unnest(generate_series(s - s % 3600000000, e - 1, 3600000000)) AS h FROM spans)
), steps AS (
  SELECT h, t, sum(d) AS d FROM (SELECT h, a AS t, 1 AS d FROM parts UNION ALL SELECT h, b, -1 FROM parts) GROUP BY h, t
), running AS (
  SELECT h, t, sum(d) OVER (PARTITION BY h ORDER BY t) AS n FROM steps
), peaks AS (
  SELECT h, max(n) AS peak_runs, first(t ORDER BY n DESC, t) AS peak_t FROM running GROUP BY h
)
SELECT make_timestamp(h) AS hour_start, CAST(peak_runs AS BIGINT) AS peak_runs, make_timestamp(peak_t) AS peak_at,
  active / 3600000000 AS avg_runs
FROM peaks JOIN (SELECT h, sum(b - a) AS active FROM parts GROUP BY h) USING (h)
