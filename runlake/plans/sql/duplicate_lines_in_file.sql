, per_run AS (
  SELECT record_id, source_file, ingested_at, count(*) AS n FROM parsed GROUP BY record_id, source_file, ingested_at
)
SELECT source_file, record_id, CAST(max(n) AS BIGINT) AS copies
FROM per_run GROUP BY record_id, source_file HAVING max(n) >= 2
