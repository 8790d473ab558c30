WITH {{measurements}}
SELECT device_id, if(tier = 'raw', event_time,
  time_bucket(INTERVAL 6 HOUR, event_time)) AS period_start, tier,
  count(*) AS measurements, count(*) FILTER (reading > 1000) AS alerts,
  (sum(reading) FILTER (reading BETWEEN 0 AND 1000))::BIGINT AS usage, min(reading) AS min_reading,
  max(reading) AS max_reading,
  last(reading ORDER BY event_time) AS last_reading,
  last(battery ORDER BY event_time) AS last_battery
FROM (SELECT *, if(event_time < TIMESTAMP '2025-03-10', 'summary', 'raw') AS tier FROM measured)
GROUP BY ALL
