SELECT source_file, CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count_if(len(dq_failed_rules) > 0) AS BIGINT) AS quarantined_rows,
  count_if(len(dq_failed_rules) > 0) / count(*) AS quarantine_ratio,
  count_if(len(dq_failed_rules) > 0) / count(*) <= 0.25 AS passed
FROM tagged GROUP BY source_file
