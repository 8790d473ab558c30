WITH RECURSIVE {{measurements}},
{{registry_entries}},
high AS MATERIALIZED (
  SELECT m.device_id, reading, gateway_id, date_trunc('hour', event_time) AS hour,
         dense_rank() OVER (ORDER BY hour, gateway_id) AS cell
  FROM measured m ASOF JOIN entries e ON e.device_id = m.device_id AND e.valid_from <= m.event_time
  WHERE reading > 1000 AND gateway_id IS NOT NULL AND reading_mode = 'interval'
),
cells AS (SELECT DISTINCT cell, hour, gateway_id, parent_id
  FROM high LEFT JOIN gateways USING (gateway_id)),
touching AS MATERIALIZED (
  SELECT a.cell, b.cell AS other FROM cells a JOIN cells b
    ON b.hour BETWEEN a.hour - INTERVAL 1 HOUR AND a.hour + INTERVAL 1 HOUR
   AND (a.gateway_id IN (b.gateway_id, b.parent_id) OR b.gateway_id = a.parent_id)
),
reached(cell, other) AS (
  SELECT cell, cell FROM cells UNION SELECT r.cell, t.other
  FROM reached r JOIN touching t ON t.cell = r.other
)
SELECT min(hour) AS first_hour, arg_min(gateway_id, cell) AS first_gateway_id,
       max(hour) AS last_hour,
       count(DISTINCT gateway_id) AS gateways, count(DISTINCT device_id) AS devices,
       count(*) AS alerts, max(reading) AS peak_reading
FROM high JOIN (SELECT cell, min(other) AS incident FROM reached GROUP BY cell) USING (cell)
GROUP BY incident
