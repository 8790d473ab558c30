WITH {{measurements}},
{{registry_entries}},
weeks AS (SELECT device_id, date_trunc('week', day)::DATE AS week_start,
  sum(usage) / count(*) AS daily_mean FROM daily GROUP BY ALL)
SELECT w.device_id, w.week_start, device_type, w.daily_mean,
       w.daily_mean / nullif(p.daily_mean, 0) AS ratio,
       cume_dist() OVER (PARTITION BY w.week_start,
         device_type ORDER BY w.daily_mean) AS peer_percentile
FROM weeks w LEFT JOIN latest USING (device_id)
LEFT JOIN weeks p ON p.device_id = w.device_id AND p.week_start = w.week_start - 7
