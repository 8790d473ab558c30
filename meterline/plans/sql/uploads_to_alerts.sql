WITH {{normalized_uploads}}
SELECT record_id, route, "timestamp", device_type, device_id, reading, unit, battery, location,
       status, anomaly
FROM normalized WHERE published_at IS NOT NULL AND reading > 1000
