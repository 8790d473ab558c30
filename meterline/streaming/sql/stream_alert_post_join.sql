WITH {{decoded_records}},
{{device_posts}}
SELECT sequence_no, partition_key, count(post_id) AS posts,
       first(post_id ORDER BY received_at, post_id) AS first_post_id,
       min(epoch_us(received_at) - epoch_us(arrival_time)) / 1e6 AS delay_s
FROM records r LEFT JOIN posts p
  ON p.device_id = r.partition_key AND received_at BETWEEN arrival_time - INTERVAL 1 MINUTE
    AND arrival_time + INTERVAL 15 MINUTE
WHERE reading > 1000 GROUP BY sequence_no, partition_key
