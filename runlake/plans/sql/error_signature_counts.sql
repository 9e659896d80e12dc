, rec AS (
  SELECT v.*, CASE json_type(p.jo, '$.error') WHEN 'VARCHAR' THEN json_extract_string(p.jo, '$.error')
                 WHEN 'NULL' THEN NULL ELSE CAST(json_extract(p.jo, '$.error') AS VARCHAR) END AS error
  FROM valid_records v JOIN (SELECT DISTINCT record_id, jo FROM parsed) p USING (record_id)
  WHERE v.execution_status IN ('failed', 'timeout')
)
SELECT CASE WHEN error IS NOT NULL THEN trim(split_part(error, chr(10), 1), ' ') END AS error_signature,
  CAST(count(*) AS BIGINT) AS records, CAST(count(DISTINCT agent_id) AS BIGINT) AS agents
FROM rec GROUP BY 1
