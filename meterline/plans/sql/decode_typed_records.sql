WITH {{decoded_records}}
SELECT sequence_no, readable, "timestamp", device_type, device_id, reading, unit, battery, location,
       status, anomaly
FROM decoded
