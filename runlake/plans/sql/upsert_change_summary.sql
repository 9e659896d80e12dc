, src AS (
  SELECT record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at FROM tagged
  WHERE len(dq_failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC) = 1
), tgt AS (SELECT DISTINCT record_id, agent_id, execution_status, duration_ms, raw_payload, source_file, ingested_at
           FROM runlog_clean),
tk AS (SELECT DISTINCT record_id FROM tgt),
same AS (SELECT DISTINCT s.record_id FROM src s JOIN tgt t
         ON s.record_id = t.record_id AND s.agent_id IS NOT DISTINCT FROM t.agent_id
        AND s.execution_status IS NOT DISTINCT FROM t.execution_status
        AND s.duration_ms IS NOT DISTINCT FROM t.duration_ms AND s.raw_payload IS NOT DISTINCT FROM t.raw_payload
        AND s.source_file IS NOT DISTINCT FROM t.source_file AND s.ingested_at IS NOT DISTINCT FROM t.ingested_at)
SELECT
  CAST((SELECT count(*) FROM src WHERE record_id NOT IN (SELECT record_id FROM tk)) AS BIGINT) AS inserted_keys,
  CAST((SELECT count(*) FROM src WHERE record_id IN (SELECT record_id FROM tk)) AS BIGINT) AS matched_keys,
  CAST((SELECT count(*) FROM src WHERE record_id IN (SELECT record_id FROM tk)
                                    AND record_id NOT IN (SELECT record_id FROM same)) AS BIGINT) AS changed_keys,
  CAST((SELECT count(*) FROM tk WHERE record_id NOT IN (SELECT record_id FROM src)) AS BIGINT) AS untouched_keys
