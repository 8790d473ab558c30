WITH {{decoded_records}},
marked AS (
  SELECT *, arrival_time > lag(arrival_time) OVER (PARTITION BY partition_key
    ORDER BY arrival_time) + INTERVAL 90 MINUTE AS starts
  FROM records WHERE reading > 1000
)
SELECT partition_key, min(arrival_time) AS started_at, max(arrival_time) AS ended_at,
       count(*) AS alerts,
       max(reading) FILTER (isfinite(reading)) AS peak_reading
FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY partition_key
  ORDER BY arrival_time) AS number FROM marked)
GROUP BY partition_key, number
