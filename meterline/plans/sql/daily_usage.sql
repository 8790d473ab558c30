WITH {{measurements}},
days AS (
  SELECT device_id, day, count(*) AS measurements, sum(reading)::BIGINT AS usage,
         max(reading) AS peak_reading,
         first(event_time ORDER BY reading DESC, event_time) AS peak_at,
         first(unit ORDER BY votes DESC, unit) AS unit
  FROM (SELECT *, count(unit) OVER (PARTITION BY device_id, day, unit) AS votes FROM used)
  GROUP BY device_id, day
)
SELECT *, avg(usage) OVER (PARTITION BY device_id ORDER BY day
  RANGE INTERVAL 6 DAY PRECEDING) AS week_mean FROM days
