, per AS (SELECT agent_id, lower(trim(agent_id, ' ')) AS normalized, count(*) AS records FROM valid_records GROUP BY agent_id)
SELECT normalized, agent_id, CAST(records AS BIGINT) AS records FROM per
QUALIFY count(*) OVER (PARTITION BY normalized) >= 2
