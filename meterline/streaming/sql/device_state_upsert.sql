SELECT device_id, event_time, reading, unit, battery, status, ingest_time,
       min(event_time) OVER (PARTITION BY device_id) AS first_event_time
FROM ({{combined_measurements}}) QUALIFY event_time = max(event_time) OVER (PARTITION BY device_id)
