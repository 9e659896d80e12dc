, s AS (
  SELECT CAST(count(*) AS BIGINT) AS total_rows,
    CAST(count_if(len(dq_failed_rules) = 0) AS BIGINT) AS valid_rows,
    CAST(count_if(len(dq_failed_rules) > 0) AS BIGINT) AS quarantined_rows,
    coalesce(count_if(len(dq_failed_rules) > 0) / nullif(count(*), 0), 0.0) AS quarantine_ratio
  FROM tagged
)
SELECT *, 0.25 AS limit_ratio, quarantine_ratio <= 0.25 AS passed FROM s
