WITH {{registry_entries}},
counted AS (SELECT device_id, count(*) AS readings FROM warehouse_readings GROUP BY ALL),
voted AS (
  SELECT device_id, device_type AS reported_type FROM warehouse_readings
  WHERE device_type <> 'unknown'
  GROUP BY device_id, device_type
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY count(*) DESC, device_type) = 1
)
SELECT device_id, coalesce(readings, 0) AS readings, reported_type, device_type AS registered_type,
  CASE WHEN entry_id IS NULL THEN 'unregistered' WHEN counted.readings IS NULL THEN 'silent'
       WHEN reported_type <> device_type THEN 'type_mismatch' ELSE 'ok' END AS verdict
FROM counted LEFT JOIN voted USING (device_id) FULL JOIN latest USING (device_id)
WHERE device_id <> 'unknown'
