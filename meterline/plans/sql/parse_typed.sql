WITH {{decoded_records}}
SELECT sequence_no,
  CASE WHEN readable THEN struct_pack("timestamp", device_type, device_id, reading, unit, battery,
    location, status, anomaly) END AS record
FROM decoded
