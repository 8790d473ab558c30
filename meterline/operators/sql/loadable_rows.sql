-- The warehouse row of each object in `documents` that fits the table.
loadable AS (
  SELECT * REPLACE (TRY_CAST(reading AS BIGINT) AS reading,
    TRY_CAST(battery AS SMALLINT) AS battery)
  FROM (
    SELECT sequence_no, partition_key,
      doc ->> '$.device_type' AS device_type,
      doc ->> '$.device_id' AS device_id,
      CASE WHEN json_type(doc, '$.reading') IN ('BIGINT', 'UBIGINT') THEN doc ->> '$.reading'
           WHEN json_type(doc, '$.reading') = 'DOUBLE'
             THEN printf('%.0f', trunc((doc ->> '$.reading')::DOUBLE)) END AS reading,
      doc ->> '$.unit' AS unit,
      CASE WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN trunc((doc ->> '$.battery')::DOUBLE) END AS battery,
      doc ->> '$.status' AS status,
      CASE WHEN json_type(doc, '$.timestamp') = 'DOUBLE'
        THEN printf('%.6f', (doc ->> '$.timestamp')::DOUBLE)
           ELSE doc ->> '$.timestamp' END AS "timestamp",
      CASE WHEN json_type(doc, '$.anomaly') = 'BOOLEAN'
        THEN (doc ->> '$.anomaly') = 'true' END AS anomaly,
      doc ->> '$.location' AS location,
      CASE WHEN json_type(doc, '$.ingest_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN (doc ->> '$.ingest_time')::DOUBLE END AS ingest_time
    FROM documents WHERE json_type(doc) = 'OBJECT')
  WHERE (reading IS NULL OR TRY_CAST(reading AS BIGINT) IS NOT NULL)
    AND (battery NOT BETWEEN -32768 AND 32767 OR length(device_type) > 50 OR length(device_id) > 64
         OR length(unit) > 10 OR length(status) > 32 OR length("timestamp") > 32
           OR length(location) > 100) IS NOT TRUE
)
