, obj AS (SELECT jo FROM objects WHERE jo IS NOT NULL),
kinds AS (
  SELECT f.field,
    CASE json_type(jo, '$.' || f.field)
      WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
      WHEN 'DOUBLE' THEN 'fraction' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'OBJECT' THEN 'object'
      WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' END AS json_type,
    TRY_CAST(json_extract_string(jo, '$.duration_ms') AS INTEGER) AS d32
  FROM obj, (VALUES ('agent'), ('status'), ('duration_ms')) f(field)
)
SELECT field, json_type, CAST(count(*) AS BIGINT) AS rows FROM kinds
WHERE json_type IS NOT NULL
  AND ((field IN ('agent', 'status') AND json_type <> 'string')
       OR (field = 'duration_ms' AND (json_type <> 'integer' OR d32 IS NULL)))
GROUP BY field, json_type
