WITH RECURSIVE {{decoded_records}},
raised AS MATERIALIZED (
  SELECT sequence_no, partition_key, arrival_time,
         row_number() OVER (PARTITION BY partition_key ORDER BY arrival_time, sequence_no) AS place
  FROM records WHERE reading > 1000
),
notified(partition_key, place, notified_at, suppressed_before) AS (
  SELECT partition_key, place, arrival_time, 0::BIGINT FROM raised WHERE place = 1
  UNION ALL
  SELECT n.partition_key, min(r.place), min(r.arrival_time), min(r.place) - n.place - 1
  FROM notified n JOIN raised r ON r.partition_key = n.partition_key
    AND r.arrival_time >= n.notified_at + INTERVAL 6 HOUR
  GROUP BY n.partition_key, n.place
)
SELECT sequence_no, partition_key, notified_at, suppressed_before
FROM notified JOIN raised USING (partition_key, place)
