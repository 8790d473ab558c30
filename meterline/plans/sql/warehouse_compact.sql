WITH {{measurements}}
SELECT device_id, event_time, device_type, reading, unit, battery, status, location, ingest_time,
       count(*) OVER (PARTITION BY device_id, event_time) AS versions,
       count(DISTINCT reading) OVER (PARTITION BY device_id, event_time) > 1 AS corrected
FROM timed {{winning_rows}}
