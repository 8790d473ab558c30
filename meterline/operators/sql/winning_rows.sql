WHERE reading IS NOT NULL AND device_id <> 'unknown'
  AND event_time BETWEEN ingested_at - INTERVAL 7 DAY AND ingested_at + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
  PARTITION BY device_id, event_time
  ORDER BY ingest_time DESC, reading DESC, battery DESC NULLS LAST, status DESC NULLS LAST,
           unit DESC NULLS LAST, device_type DESC NULLS LAST, location DESC NULLS LAST) = 1
