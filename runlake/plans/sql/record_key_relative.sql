, rel AS (
  SELECT DISTINCT
    CASE WHEN starts_with(source_file, 'file:/mnt/landing/agent_runs/') THEN substr(source_file, 30)
         ELSE source_file END AS relative_path,
    raw_payload
  FROM runlog_raw
)
SELECT sha256(relative_path || '||' || raw_payload) AS record_id, relative_path, raw_payload FROM rel
