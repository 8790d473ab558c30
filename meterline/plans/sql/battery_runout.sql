WITH {{measurements}},
levels AS (
  SELECT *, coalesce(battery - lag(battery) OVER (PARTITION BY device_id ORDER BY event_time) >= 20,
    false) AS is_swap
  FROM measured WHERE battery BETWEEN 0 AND 100
),
cycles AS (
  SELECT device_id, swaps, min(event_time) AS cycle_start,
         last(battery ORDER BY event_time) AS last_battery,
    CASE WHEN count(*) < 3 THEN NULL WHEN min(battery) = max(battery) THEN 0
      ELSE -regr_slope(battery, age) END AS drain_per_day
  FROM (SELECT *, (sum(is_swap::INTEGER) OVER series)::BIGINT AS swaps,
               (epoch_us(event_time) - min(epoch_us(event_time)) OVER series) / 86400e6 AS age
        FROM levels WINDOW series AS (PARTITION BY device_id ORDER BY event_time))
  GROUP BY device_id, swaps
)
SELECT *, CASE WHEN drain_per_day > 0.01 THEN last_battery / drain_per_day END AS days_left
FROM cycles QUALIFY swaps = max(swaps) OVER (PARTITION BY device_id)
