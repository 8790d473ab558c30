WITH {{normalized_uploads}}
SELECT record_id AS sequence, partition_key, {{normalized_json}} AS data, device_type, reading,
       unit, battery,
       status, anomaly, location, epoch_us(received_at) / 1e6 AS ingest_time
FROM normalized WHERE route = 'edge'
