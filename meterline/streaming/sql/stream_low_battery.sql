WITH {{decoded_records}},
levels AS (
  SELECT *, coalesce(last_value(CASE WHEN battery < 15 THEN true WHEN battery >= 30
    THEN false END IGNORE NULLS) OVER (
    PARTITION BY partition_key ORDER BY arrival_time,
    sequence_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS has_ticket
  FROM records WHERE partition_key <> 'unknown' AND battery BETWEEN 0 AND 100
)
SELECT sequence_no, partition_key, arrival_time, battery, if(has_ticket, 'close', 'open') AS action
FROM levels WHERE if(has_ticket, battery >= 30, battery < 15)
