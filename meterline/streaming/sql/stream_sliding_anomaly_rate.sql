WITH {{decoded_records}}
SELECT time_bucket(INTERVAL 15 MINUTE, arrival_time) - to_minutes(back) AS window_start, location,
       count(*) AS records,
       count(*) FILTER (anomaly) AS anomalies, count(*) FILTER (anomaly) / count(*) AS anomaly_rate
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM decoded) GROUP BY ALL
