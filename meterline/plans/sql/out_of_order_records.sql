WITH {{decoded_records}}
SELECT sequence_no, partition_key, event_time,
  max(event_time) OVER (PARTITION BY partition_key ORDER BY sequence_no
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before,
  (epoch_us(newest_before) - epoch_us(event_time)) / 1e6 AS behind_s
FROM records WHERE plausible AND partition_key <> 'unknown' QUALIFY event_time < newest_before
