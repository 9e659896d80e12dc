SELECT source_file, max(source_system) AS source_system, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT record_id) AS BIGINT) AS records, CAST(count(DISTINCT ingested_at) AS BIGINT) AS runs,
  min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM parsed GROUP BY source_file
