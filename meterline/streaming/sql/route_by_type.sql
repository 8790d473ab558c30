WITH {{decoded_records}}
SELECT CASE device_type WHEN 'water_meter' THEN 'water' WHEN 'electricity_meter' THEN 'electricity'
  ELSE 'unrouted' END AS channel,
       sequence_no, partition_key, device_type, reading, unit
FROM decoded
