-- The entries that are ever in force, and each device's latest one.
entries AS (
  SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from) FROM meter_registry
  QUALIFY row_number() OVER (PARTITION BY device_id, valid_from ORDER BY entry_id DESC) = 1
),
latest AS (SELECT * FROM entries
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY valid_from DESC) = 1)
