, errors AS (
  SELECT v.record_id, v.agent_id, v.started_at, v.execution_status = 'success' AS good,
    split_part(CASE json_type(p.jo, '$.error') WHEN 'VARCHAR' THEN json_extract_string(p.jo, '$.error') WHEN 'NULL' THEN NULL
               ELSE CAST(json_extract(p.jo, '$.error') AS VARCHAR) END, chr(10), 1) AS error
  FROM valid_records v JOIN (SELECT DISTINCT record_id, jo FROM parsed) p USING (record_id)
  WHERE v.started_at IS NOT NULL
), ordered AS (
  SELECT *, row_number() OVER w AS place, row_number() OVER (PARTITION BY agent_id, good ORDER BY started_at, record_id) AS own,
    lead(started_at) OVER w AS next_at
  FROM errors WINDOW w AS (PARTITION BY agent_id ORDER BY started_at, record_id)
), failed AS (
  SELECT *, place - own AS stretch FROM ordered WHERE NOT good
), main AS (
  SELECT agent_id, stretch, error FROM failed WHERE error IS NOT NULL GROUP BY agent_id, stretch, error
  QUALIFY row_number() OVER (PARTITION BY agent_id, stretch ORDER BY count(*) DESC, error) = 1
)
SELECT agent_id, arg_min(record_id, place) AS first_record_id, min(started_at) AS outage_start, count(*) AS failed_runs,
  arg_max(struct_pack(t := next_at), place).t AS recovered_at, any_value(main.error) AS main_error
FROM failed LEFT JOIN main USING (agent_id, stretch)
GROUP BY agent_id, stretch HAVING count(*) >= 3
