, rec AS (
  SELECT source_file, record_id, count(*) AS copies, bool_or(len(dq_failed_rules) = 0) AS ok
  FROM tagged GROUP BY source_file, record_id
)
SELECT source_file, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS records,
  CAST(count_if(ok) AS BIGINT) AS valid_records, CAST(count_if(NOT ok) AS BIGINT) AS rejected_records,
  CAST(sum(copies) - count(*) AS BIGINT) AS collapsed_rows
FROM rec GROUP BY source_file
