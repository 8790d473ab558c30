WITH {{measurements}},
{{device_posts}}
SELECT post_id, p.device_id, event_time, reading,
       (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS offset_s,
       CASE WHEN reading IS NULL THEN 'no_reading' WHEN reading > 1000 THEN 'high'
         ELSE 'not_high' END AS verdict
FROM posts p LEFT JOIN measured m
  ON m.device_id = p.device_id AND event_time BETWEEN received_at - INTERVAL 2 HOUR
    AND received_at + INTERVAL 2 HOUR
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY abs(offset_s), event_time) = 1
