WITH {{measurements}},
{{registry_entries}},
hours AS (
  SELECT premises, hour, sum(usage) FILTER (device_type = 'water_meter') AS water,
         sum(usage) FILTER (device_type = 'electricity_meter') AS power
  FROM hourly JOIN latest USING (device_id) WHERE premises IS NOT NULL GROUP BY ALL
)
SELECT premises, count(*) AS hours, sum(water)::BIGINT AS water_total,
       sum(power)::BIGINT AS power_total,
       CASE WHEN min(water) < max(water) AND min(power) < max(power)
         THEN corr(water, power) END AS correlation
FROM hours WHERE water IS NOT NULL AND power IS NOT NULL GROUP BY premises HAVING count(*) >= 24
