WITH {{measurements}}
SELECT device_id, "timestamp",
  CASE WHEN "timestamp" IS NULL THEN 'missing' WHEN event_time IS NULL THEN 'invalid'
       WHEN regexp_matches("timestamp", '^0*[1-9]\d{11}') THEN 'millis'
       WHEN regexp_full_match("timestamp", '[\d.]+') THEN 'seconds' ELSE 'iso' END AS encoding,
  event_time
FROM timed
