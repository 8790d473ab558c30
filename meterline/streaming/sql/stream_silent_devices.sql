WITH signs AS (SELECT DISTINCT partition_key, make_timestamp(epoch_us(arrival_time)) AS last_seen
  FROM stream_records)
SELECT partition_key, last_seen, last_seen + INTERVAL 6 HOUR AS offline_at,
       lead(last_seen) OVER (PARTITION BY partition_key ORDER BY last_seen) AS resumed_at
FROM signs WHERE partition_key <> 'unknown'
QUALIFY coalesce(resumed_at, (SELECT max(last_seen) FROM signs)) > offline_at
