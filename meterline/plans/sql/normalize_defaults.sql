WITH {{normalized_uploads}}
SELECT record_id, device_type, device_id,
       CASE WHEN json_type(doc, '$.reading') <> 'VARCHAR' THEN reading END AS reading, unit,
  CASE WHEN NOT json_exists(doc, '$.battery') THEN -1
       WHEN json_type(doc, '$.battery') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
         THEN (doc ->> '$.battery')::DOUBLE END AS battery,
  status
FROM normalized
