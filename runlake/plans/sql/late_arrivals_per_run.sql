, rec AS (SELECT DISTINCT ingested_at, record_id, started_at FROM parsed WHERE started_at IS NOT NULL)
SELECT ingested_at, CAST(count(*) AS BIGINT) AS records,
  CAST(count_if(epoch_us(ingested_at) - epoch_us(started_at) > 48 * 3600000000) AS BIGINT) AS late_records,
  max((epoch_us(ingested_at) - epoch_us(started_at)) / 3600000000.0) AS max_lag_hours
FROM rec GROUP BY ingested_at
