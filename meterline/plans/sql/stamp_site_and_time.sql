WITH {{normalized_uploads}}
SELECT record_id, CASE WHEN json_type(doc, '$.location') = 'VARCHAR'
  THEN doc ->> '$.location' END AS sent_location,
       location, epoch_us(received_at) / 1e6 AS ingest_time
FROM normalized
