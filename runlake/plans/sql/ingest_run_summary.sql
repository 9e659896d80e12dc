, firsts AS (SELECT source_file, min(ingested_at) AS first_at FROM runlog_raw GROUP BY source_file)
SELECT r.ingested_at, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT r.source_file) AS BIGINT) AS files,
  CAST(count(DISTINCT CASE WHEN f.first_at < r.ingested_at THEN r.source_file END) AS BIGINT) AS reloaded_files,
  CAST(count(DISTINCT r.source_system) AS BIGINT) AS systems
FROM runlog_raw r JOIN firsts f USING (source_file)
GROUP BY r.ingested_at
