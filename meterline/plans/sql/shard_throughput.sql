WITH arrivals AS (
  SELECT DISTINCT *, date_trunc('minute', make_timestamp(epoch_us(arrival_time))) AS minute,
         date_trunc('hour', minute) AS hour
  FROM stream_records
),
counted AS (
  SELECT *, count(*) OVER (PARTITION BY shard, minute) AS of_minute,
         count(*) OVER (PARTITION BY hour) AS of_hour,
         count(*) OVER (PARTITION BY shard, hour, partition_key) AS of_key
  FROM arrivals
)
SELECT shard, hour, count(*) AS records, sum(octet_length(data))::BIGINT AS bytes,
       count(DISTINCT partition_key) AS keys,
       max(of_minute) AS peak_minute_records,
       first(partition_key ORDER BY of_key DESC, partition_key) AS top_key,
       max(of_key) / count(*) AS top_key_share, count(*) / max(of_hour) AS shard_share
FROM counted GROUP BY shard, hour
