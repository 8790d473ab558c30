WITH {{normalized_uploads}}
SELECT c.record_id,
  if(c.reason IN ('malformed', 'not_object'), 'error', 'ok') AS edge_status,
  CASE WHEN edge_status = 'error' THEN c.reason
       WHEN c.cloud_received_at IS NULL THEN 'lost'
       ELSE coalesce(c.reason, 'delivered') END AS outcome,
  n.device_id, n.reading, n.anomaly, n.event_time, epoch_us(n.published_at) / 1e6 AS ingest_time,
  n.published_at > n.received_at + INTERVAL 5 SECOND AS timed_out
FROM checked c LEFT JOIN normalized n ON n.record_id = c.record_id AND n.published_at IS NOT NULL
WHERE c.route = 'relay'
