WITH steps AS (
  SELECT *, unnest(range(100))::INTEGER AS step
  FROM (SELECT gateway_id, site, row_number() OVER (ORDER BY gateway_id) - 1 AS s FROM gateways)
),
readings AS (
  SELECT 'WM' || (1001 + s) AS device_id, step, gateway_id, site, 'water_meter' AS device_type,
         (15000 + step)::DOUBLE AS reading, 'L' AS unit, greatest(92 - step, 0) AS battery
         FROM steps
  UNION ALL
  SELECT 'EM' || (2001 + s), step, gateway_id, site, 'electricity_meter', 3 + step / 2, 'kWh',
         greatest(85 - step, 0) FROM steps
)
SELECT device_id, step, gateway_id, TIMESTAMP '2025-03-23' + to_seconds(step) AS sent_at,
       device_type, reading, unit, battery,
       json_object('device_type', device_type, 'device_id', device_id, 'reading', reading, 'unit',
         unit, 'battery', battery,
                   'timestamp', epoch_ms(sent_at)::VARCHAR, 'status', 'normal', 'anomaly', false,
                   'location', site)::VARCHAR AS payload
FROM readings
