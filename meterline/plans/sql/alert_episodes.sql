WITH {{measurements}}
SELECT device_id, min(event_time) AS started_at, max(event_time) AS last_high_at,
       count(*) AS measurements,
       max(reading) AS peak_reading, first(event_time ORDER BY reading DESC, event_time) AS peak_at,
       last(next_time ORDER BY event_time) AS cleared_at
FROM (SELECT *, lead(event_time) OVER series AS next_time,
  sum((reading <= 1000)::INTEGER) OVER series AS run
      FROM measured WINDOW series AS (PARTITION BY device_id ORDER BY event_time))
WHERE reading > 1000 GROUP BY device_id, run
