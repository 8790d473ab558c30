WITH {{measurements}},
wet AS (
  SELECT device_id, day, min(reading) AS least_flow, sum(reading) AS usage,
         day - (row_number() OVER (PARTITION BY device_id ORDER BY day))::INTEGER AS streak
  FROM used WHERE device_type = 'water_meter' AND hour(event_time) < 6
  GROUP BY device_id, day HAVING count(*) >= 3 AND min(reading) > 0
)
SELECT device_id, min(day) AS first_night, max(day) AS last_night, count(*)::INTEGER AS nights,
       min(least_flow) AS min_flow, sum(usage)::BIGINT AS night_usage
FROM wet GROUP BY device_id, streak HAVING count(*) >= 3
