SELECT *, {{ingest_instant}} AS ingested_at, "timestamp" AS time_text,
  {{event_instant}} AS event_time
