-- `bodies` with their `reason` or `partition_key` as `checked`, and the accepted ones with the
-- typed
-- fields of their normalized record as `normalized`.
{{json_documents}},
checked AS (
  SELECT *,
    CASE WHEN doc IS NULL THEN 'malformed'
         WHEN json_type(doc) <> 'OBJECT' THEN 'not_object'
         WHEN json_type(doc, '$.device_id') <> 'VARCHAR' OR (doc ->> '$.device_id') = ''
           THEN 'bad_key' END AS reason,
    CASE WHEN reason IS NULL THEN coalesce(doc ->> '$.device_id', 'unknown') END AS partition_key
  FROM documents
),
as_sent AS (
  SELECT *, {{typed_fields}}, {{numeric_value}} AS value, doc ->> '$.timestamp' AS time_text
  FROM checked WHERE reason IS NULL
),
normalized AS (
  SELECT * REPLACE (
      if(json_exists(doc, '$.device_type'), device_type, 'unknown') AS device_type,
      partition_key AS device_id,
      if(json_exists(doc, '$.unit'), unit, 'L') AS unit,
      if(json_exists(doc, '$.battery'), battery, -1) AS battery,
      if(json_exists(doc, '$.status'), status, 'unknown') AS status,
      'Dublin' AS location,
      value IS NULL OR (NOT isnan(value) AND value NOT BETWEEN 0 AND 1000) AS anomaly),
    CASE WHEN NOT json_exists(doc, '$.timestamp') THEN received_at ELSE
      {{event_instant}} END AS event_time
  FROM as_sent
)
