SELECT date_trunc('hour', make_timestamp(epoch_us(received_at))) AS hour, count(*) AS arrived,
       count(*) FILTER (delay < 0) AS clock_behind, count(*) FILTER (delay > 5) AS timed_out,
       avg(delay) FILTER (delay >= 0) AS mean_delay_s, max(delay) FILTER (delay >= 0) AS max_delay_s
FROM (SELECT *, (epoch_us(cloud_received_at) - epoch_us(received_at)) / 1e6 AS delay
  FROM meter_uploads)
WHERE route = 'relay' AND delay IS NOT NULL GROUP BY ALL
