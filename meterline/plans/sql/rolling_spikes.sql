WITH {{measurements}}
SELECT device_id, event_time, reading, count(*) OVER baseline AS baseline_count,
       avg(reading) OVER baseline AS baseline_mean,
       stddev_samp(reading) OVER baseline AS baseline_stddev,
       (reading - baseline_mean) / nullif(baseline_stddev, 0) AS score
FROM used
WINDOW baseline AS (PARTITION BY device_id ORDER BY epoch_us(event_time)
  RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING)
QUALIFY baseline_count >= 12 AND score > 4 + 1e-12
