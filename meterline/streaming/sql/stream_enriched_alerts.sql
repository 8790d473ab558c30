WITH {{decoded_records}},
{{registry_entries}}
SELECT sequence_no, partition_key, reading, premises, gateway_id, site,
       coalesce(reading_mode = 'register', false) AS expected
FROM decoded d ASOF LEFT JOIN entries e ON e.device_id = d.partition_key
  AND e.valid_from <= d.arrival_time
LEFT JOIN gateways USING (gateway_id) WHERE reading > 1000
