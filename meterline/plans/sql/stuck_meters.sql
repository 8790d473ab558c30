WITH {{measurements}}
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, reading,
       count(*) AS measurements,
       max(event_time) = max(last_time) AS ongoing
FROM (SELECT *, max(event_time) OVER (PARTITION BY device_id) AS last_time,
             row_number() OVER (PARTITION BY device_id ORDER BY event_time)
             - row_number() OVER (PARTITION BY device_id, reading ORDER BY event_time) AS run
             FROM measured)
GROUP BY device_id, reading, run
HAVING reading <> 0 AND count(*) >= 6 AND ended_at >= started_at + INTERVAL 12 HOUR
