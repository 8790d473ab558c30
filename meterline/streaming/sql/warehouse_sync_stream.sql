WITH {{decoded_records}},
{{loadable_rows}}
SELECT * EXCLUDE (sequence_no, partition_key) FROM loadable l
ANTI JOIN warehouse_readings w ON w.device_id IS NOT DISTINCT FROM l.device_id
  AND w."timestamp" IS NOT DISTINCT FROM l."timestamp"
    AND w.ingest_time IS NOT DISTINCT FROM l.ingest_time
QUALIFY row_number() OVER (PARTITION BY device_id, "timestamp",
  ingest_time ORDER BY sequence_no) = 1
