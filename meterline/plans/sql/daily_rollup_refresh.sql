WITH {{measurements}},
rebuilt AS (
  SELECT device_id, event_time::DATE AS day, sum(reading)::BIGINT AS usage, count(*) AS measurements
  FROM ({{combined_measurements}}) WHERE reading BETWEEN 0 AND 1000 GROUP BY ALL
)
SELECT rebuilt.*, daily.usage AS previous_usage,
  CASE WHEN daily.usage IS NULL THEN 'inserted'
       WHEN daily.usage = rebuilt.usage AND daily.measurements = rebuilt.measurements
         THEN 'unchanged'
       ELSE 'updated' END AS change
FROM rebuilt LEFT JOIN daily USING (device_id, day)
