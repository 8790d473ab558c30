CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
  THEN TRY_CAST(doc ->> '$.timestamp' AS BIGINT) END AS "timestamp",
doc ->> '$.device_type' AS device_type,
doc ->> '$.device_id' AS device_id,
CASE WHEN json_type(doc, '$.reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       OR (doc ->> '$.reading') IN ('NaN', 'Infinity', '+Infinity', '-Infinity', '+INF', '-INF')
     THEN TRY_CAST(doc ->> '$.reading' AS DOUBLE) END AS reading,
doc ->> '$.unit' AS unit,
CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT')
  THEN TRY_CAST(doc ->> '$.battery' AS INTEGER) END AS battery,
doc ->> '$.location' AS location,
doc ->> '$.status' AS status,
CASE WHEN json_type(doc, '$.anomaly') = 'BOOLEAN' THEN (doc ->> '$.anomaly') = 'true' END AS anomaly
