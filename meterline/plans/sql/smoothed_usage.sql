WITH {{measurements}}
SELECT h.device_id, h.hour, h.usage,
  sum(p.usage * pow(0.5, date_diff('hour', p.hour, h.hour) / 12)) / sum(pow(0.5,
    date_diff('hour', p.hour, h.hour) / 12)) AS smoothed
FROM hourly h JOIN hourly p ON p.device_id = h.device_id AND p.hour <= h.hour GROUP BY ALL
