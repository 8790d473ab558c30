WITH rejected AS (WITH {{normalized_uploads}} SELECT * FROM checked WHERE reason IS NOT NULL),
pieces AS (
  SELECT record_id, received_at, 0 AS position, doc::JSON AS piece FROM rejected
  WHERE reason = 'bad_key'
  UNION ALL
  SELECT record_id, received_at, generate_subscripts(json_extract(doc, '$[*]'), 1),
         unnest(json_extract(doc, '$[*]'))
  FROM rejected WHERE json_type(doc) = 'ARRAY'
),
bodies AS (
  SELECT *, coalesce(json_type(piece, '$.device_id') IN ('BIGINT', 'UBIGINT'),
    false) AS key_repaired,
         if(key_repaired, json_merge_patch(piece,
           json_object('device_id', piece ->> '$.device_id')), piece)::VARCHAR AS payload
  FROM pieces
),
{{normalized_bodies}}
SELECT record_id, position::INTEGER AS position, key_repaired, device_id, reading, anomaly,
       event_time FROM normalized
