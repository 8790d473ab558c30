WITH {{measurements}},
{{registry_entries}},
pairs AS (
  SELECT device_id, event_time AS gap_start,
         lead(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS gap_end,
         (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS distance, battery
  FROM measured
)
SELECT p.device_id, gap_start, gap_end, period_s,
       floor(distance / period_s + 0.5)::BIGINT - 1 AS missed, battery AS battery_before
FROM pairs p ASOF JOIN entries e ON e.device_id = p.device_id AND e.valid_from <= p.gap_start
WHERE period_s > 0 AND distance > 2.5 * period_s
