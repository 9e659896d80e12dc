, ranked AS (
  SELECT agent_id, CAST(row_number() OVER (PARTITION BY agent_id ORDER BY duration_ms DESC, record_id) AS INTEGER) AS rank,
    record_id, duration_ms, execution_status, source_file
  FROM valid_records
)
SELECT * FROM ranked WHERE rank <= 3
