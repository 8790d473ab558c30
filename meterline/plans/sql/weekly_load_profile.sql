WITH {{measurements}},
{{registry_entries}}
SELECT device_type, isodow(hour)::INTEGER AS weekday, hour(hour)::INTEGER AS hour_of_day,
       count(*) AS device_hours,
       avg(usage) AS mean_usage, stddev_samp(usage) AS stddev_usage, median(usage) AS median_usage,
       avg((usage = 0)::INTEGER) AS idle_share
FROM hourly LEFT JOIN latest USING (device_id) GROUP BY ALL
