SELECT l.source_file, CAST(count(*) AS BIGINT) AS lines, max(l.landed_at) AS landed_at
FROM runlog_landing l
WHERE l.source_file NOT IN (SELECT DISTINCT source_file FROM runlog_raw)
GROUP BY l.source_file
