timed AS MATERIALIZED ({{timed_rows}} FROM warehouse_readings),
measured AS (SELECT * FROM timed {{winning_rows}}),
used AS (
  SELECT *, event_time::DATE AS day, date_trunc('hour', event_time) AS hour
  FROM measured WHERE reading BETWEEN 0 AND 1000
),
hourly AS (SELECT device_id, hour, sum(reading)::BIGINT AS usage FROM used GROUP BY ALL),
daily AS (SELECT device_id, day, sum(reading)::BIGINT AS usage, count(*) AS measurements FROM used
  GROUP BY ALL)
