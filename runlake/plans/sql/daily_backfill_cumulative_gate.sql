, runs AS (
  SELECT ingested_at, count(*) AS rows_n, count_if(len(dq_failed_rules) > 0) AS bad FROM tagged GROUP BY ingested_at
), firsts AS (
  SELECT first_at AS ingested_at, count(*) AS new_n
  FROM (SELECT record_id, min(ingested_at) AS first_at FROM tagged WHERE len(dq_failed_rules) = 0 GROUP BY record_id)
  GROUP BY first_at
), cum AS (
  SELECT r.ingested_at,
    sum(r.rows_n) OVER w AS batch_rows, sum(r.bad) OVER w AS bad_cum, sum(coalesce(f.new_n, 0)) OVER w AS new_cum
  FROM runs r LEFT JOIN firsts f USING (ingested_at)
  WINDOW w AS (ORDER BY r.ingested_at ROWS UNBOUNDED PRECEDING)
), gated AS (
  SELECT *, bad_cum / batch_rows AS quarantine_ratio, bad_cum / batch_rows <= 0.25 AS passed FROM cum
)
SELECT ingested_at, CAST(batch_rows AS BIGINT) AS batch_rows, quarantine_ratio, passed,
  CAST(coalesce(max(CASE WHEN passed THEN new_cum END) OVER (ORDER BY ingested_at ROWS UNBOUNDED PRECEDING), 0) AS BIGINT)
    AS clean_records
FROM gated
