, per_file AS (
  SELECT source_file,
    CAST(count_if(execution_status IS NULL AND dq_failed_rules = ['status_in_vocabulary']) AS BIGINT) AS dropped_rows,
    CAST(count(*) AS BIGINT) AS total_rows
  FROM tagged GROUP BY source_file
)
SELECT * FROM per_file WHERE dropped_rows > 0
