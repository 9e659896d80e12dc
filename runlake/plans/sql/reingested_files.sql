, per AS (
  SELECT source_file, min(ingested_at) AS first_at, count(DISTINCT ingested_at) AS runs
  FROM runlog_raw GROUP BY source_file HAVING count(DISTINCT ingested_at) >= 2
)
SELECT p.source_file, CAST(p.runs AS BIGINT) AS runs,
  CAST(count_if(r.ingested_at = p.first_at) AS BIGINT) AS first_run_rows,
  CAST(count_if(r.ingested_at <> p.first_at) AS BIGINT) AS surplus_rows
FROM per p JOIN runlog_raw r USING (source_file)
GROUP BY p.source_file, p.runs
