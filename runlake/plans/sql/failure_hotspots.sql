, attributes AS (
  SELECT agent_id,
    CASE json_type(jo, '$.model') WHEN 'VARCHAR' THEN json_extract_string(jo, '$.model') WHEN 'NULL' THEN NULL
      ELSE CAST(json_extract(jo, '$.model') AS VARCHAR) END AS model,
    source_system, CAST(CAST(timezone('UTC', started_at) AS DATE) AS VARCHAR) AS run_date,
    CAST(execution_status <> 'success' AS INTEGER) AS failed
  FROM tagged WHERE len(dq_failed_rules) = 0
  QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at DESC, source_system) = 1
), named AS (
  SELECT failed, unnest([{n: 1, a: 'agent_id', v: agent_id}, {n: 2, a: 'model', v: model},
    {n: 3, a: 'source_system', v: source_system}, {n: 4, a: 'run_date', v: run_date}]) AS x,
    [{n: 1, a: 'agent_id', v: agent_id}, {n: 2, a: 'model', v: model},
     {n: 3, a: 'source_system', v: source_system}, {n: 4, a: 'run_date', v: run_date}] AS others
  FROM attributes
), single AS (
  SELECT x.a AS a, x.v AS v, count(*) AS runs, sum(failed) AS failures FROM named GROUP BY ALL
), pairs AS (
  SELECT x.a AS a, x.v AS v, y.a AS b, y.v AS w, count(*) AS runs, sum(failed) AS failures
  FROM (SELECT failed, x, unnest(others) AS y FROM named) WHERE x.n < y.n GROUP BY ALL
), overall AS (SELECT sum(failed) / count(*) AS rate FROM attributes)
SELECT a AS attribute_1, v AS value_1, NULL AS attribute_2, NULL AS value_2, runs, CAST(failures AS BIGINT) AS failures,
  failures / runs AS failure_rate, failures / runs / nullif((SELECT rate FROM overall), 0) AS lift, NULL AS pair_lift
FROM single
UNION ALL
SELECT p.a, p.v, p.b, p.w, p.runs, CAST(p.failures AS BIGINT), p.failures / p.runs,
  p.failures / p.runs / nullif((SELECT rate FROM overall), 0),
  p.failures / p.runs / nullif(greatest(s.failures / s.runs, t.failures / t.runs), 0)
FROM pairs p JOIN single s ON p.a = s.a AND p.v IS NOT DISTINCT FROM s.v
  JOIN single t ON p.b = t.a AND p.w IS NOT DISTINCT FROM t.v
