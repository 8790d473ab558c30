WITH {{electricity_used}},
local AS (
  SELECT *, timezone('Europe/Dublin', timezone('UTC', event_time)) AS wall_clock FROM electricity
)
SELECT device_id, wall_clock::DATE AS local_day,
       CASE WHEN hour(wall_clock) IN (17, 18) THEN 'peak'
            WHEN hour(wall_clock) BETWEEN 8 AND 22 THEN 'day' ELSE 'night' END AS band,
       sum(kwh) AS kwh, count(*) AS measurements
FROM local GROUP BY ALL
