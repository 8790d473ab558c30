WITH {{decoded_records}},
{{measurements}},
baselines AS (
  SELECT device_id AS partition_key, middle AS median,
         greatest(median(abs(reading - middle)), 1) AS spread
  FROM (SELECT *, median(reading) OVER (PARTITION BY device_id) AS middle FROM used)
  GROUP BY device_id, middle HAVING count(*) >= 48
)
SELECT sequence_no, partition_key, reading, median, spread, (reading - median) / spread AS score
FROM decoded JOIN baselines USING (partition_key) WHERE reading BETWEEN 0 AND 1000 AND score > 8
