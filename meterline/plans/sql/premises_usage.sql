WITH {{measurements}},
{{registry_entries}}
SELECT premises, day, sum(reading * factor) FILTER (base_unit = 'L') AS litres,
       sum(reading * factor) FILTER (base_unit = 'kWh') AS kwh,
       count(*) FILTER (coalesce(base_unit, '') NOT IN ('L', 'kWh')) AS unconverted,
       count(*) AS measurements, count(DISTINCT u.device_id) AS devices
FROM used u ASOF LEFT JOIN entries e ON e.device_id = u.device_id AND e.valid_from <= u.event_time
LEFT JOIN unit_limits USING (unit) GROUP BY ALL
