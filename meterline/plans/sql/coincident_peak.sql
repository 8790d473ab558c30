WITH {{measurements}},
hours AS (SELECT location, unit, day, hour, sum(reading)::BIGINT AS usage FROM used GROUP BY ALL),
device_hours AS (SELECT location, unit, day, device_id, hour, sum(reading) AS usage FROM used
  GROUP BY ALL),
own_peaks AS (SELECT location, unit, day, device_id, max(usage) AS peak FROM device_hours
  GROUP BY ALL),
days AS (
  SELECT location, unit, day, first(hour ORDER BY usage DESC NULLS LAST, hour) AS peak_hour,
         max(usage) AS peak_usage,
         sum(peak)::BIGINT AS device_peak_sum, sum(usage) AS total
  FROM (SELECT * FROM hours UNION ALL BY NAME SELECT * FROM own_peaks) GROUP BY location, unit, day
)
SELECT * EXCLUDE (total), peak_usage / nullif(device_peak_sum, 0) AS coincidence,
       total / nullif(24 * peak_usage, 0) AS load_factor
FROM days
