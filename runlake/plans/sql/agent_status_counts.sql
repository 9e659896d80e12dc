, per AS (SELECT agent_id, execution_status, count(*) AS runs FROM valid_records GROUP BY ALL),
tot AS (SELECT agent_id, sum(runs) AS n FROM per GROUP BY agent_id)
SELECT agent_id, execution_status, CAST(runs AS BIGINT) AS runs, ((200 * runs + n) // (2 * n)) / 100 AS share
FROM per JOIN tot USING (agent_id)
