WITH {{measurements}},
{{registry_entries}},
pairs AS (
  SELECT m.device_id, event_time, reading, lag(reading) OVER series AS earlier,
         (epoch_us(event_time) - lag(epoch_us(event_time)) OVER series) / 1e6 AS elapsed_s
  FROM measured m ASOF JOIN entries e ON e.device_id = m.device_id AND e.valid_from <= m.event_time
  WHERE reading >= 0 AND reading_mode = 'register'
  WINDOW series AS (PARTITION BY m.device_id ORDER BY event_time)
)
SELECT device_id, event_time, reading, reading < earlier AS is_reset,
       if(is_reset, reading, reading - earlier) AS consumed,
       elapsed_s, consumed::DOUBLE * 3600 / elapsed_s AS hourly_rate
FROM pairs WHERE earlier IS NOT NULL
