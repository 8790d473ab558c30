WITH {{measurements}},
{{registry_entries}},
pairs AS (
  SELECT device_id, hour, usage, date_diff('hour', hour, lead(hour) OVER series) AS distance,
         lead(usage) OVER series AS next_usage
  FROM hourly JOIN latest USING (device_id) WHERE period_s BETWEEN 1 AND 3600
  WINDOW series AS (PARTITION BY device_id ORDER BY hour)
)
SELECT device_id, hour, usage::DOUBLE AS usage, false AS estimated FROM pairs
UNION ALL
SELECT device_id, hour + to_hours(step), usage + (next_usage - usage) * step / distance, true
FROM (SELECT *, unnest(range(1, distance)) AS step FROM pairs WHERE distance <= 7)
