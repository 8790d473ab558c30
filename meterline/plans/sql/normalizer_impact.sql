WITH {{normalized_uploads}},
fields AS (
  SELECT *, unnest(['device_type', 'device_id', 'reading', 'unit', 'battery', 'status', 'timestamp',
                    'anomaly', 'location', 'ingest_time']) AS field
  FROM normalized
),
sent AS (SELECT *, json_type(doc, '$.' || field) AS sent_type, doc ->> ('$.' || field) AS sent_text
  FROM fields)
SELECT received_at::DATE AS day, field, count(*) AS uploads,
  count(*) FILTER (sent_type IS NULL) AS absent, count(*) FILTER (sent_type = 'NULL') AS sent_null,
  count(*) FILTER (CASE field
    WHEN 'anomaly' THEN sent_type <> 'BOOLEAN' OR sent_text <> anomaly::VARCHAR
    WHEN 'location' THEN sent_type <> 'VARCHAR' OR sent_text <> location
    WHEN 'ingest_time' THEN {{json_kind}} <> 'number'
      OR TRY_CAST(sent_text AS DOUBLE) <> epoch_us(received_at) / 1e6
  END) AS overwritten
FROM sent GROUP BY ALL
