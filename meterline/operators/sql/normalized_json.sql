json_object(
  'device_type', coalesce(doc -> '$.device_type', '"unknown"'::JSON),
  'device_id', device_id,
  'reading', doc -> '$.reading',
  'unit', coalesce(doc -> '$.unit', '"L"'::JSON),
  'battery', coalesce(doc -> '$.battery', '-1'::JSON),
  'status', coalesce(doc -> '$.status', '"unknown"'::JSON),
  'timestamp', coalesce(doc -> '$.timestamp', to_json(epoch_us(received_at) / 1e6)),
  'anomaly', anomaly,
  'location', location,
  'ingest_time', epoch_us(published_at) / 1e6)::VARCHAR
