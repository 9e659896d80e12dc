, pairs AS (SELECT source_file, unnest(dq_failed_rules) AS rule_name FROM tagged)
SELECT source_file, rule_name, CAST(count(*) AS BIGINT) AS failures FROM pairs GROUP BY source_file, rule_name
