, pairs AS (SELECT DISTINCT raw_payload, source_file FROM parsed WHERE agent_id IS NOT NULL)
SELECT raw_payload, CAST(count(*) AS BIGINT) AS files, min(source_file) AS first_file, max(source_file) AS last_file
FROM pairs GROUP BY raw_payload HAVING count(*) >= 2
