WITH {{measurements}},
cuts AS (
  SELECT c.device_id, c.day AS shift_day,
    avg(d.usage) FILTER (d.day < c.day) AS mean_before,
    avg(d.usage) FILTER (d.day >= c.day) AS mean_after,
    (regr_sxx(d.usage, d.usage) FILTER (d.day < c.day) + regr_sxx(d.usage,
      d.usage) FILTER (d.day >= c.day))
      / regr_sxx(d.usage, d.usage) AS residual_share
  FROM daily c JOIN daily d USING (device_id) GROUP BY c.device_id, c.day
  HAVING count(*) FILTER (d.day < c.day) >= 3 AND count(*) FILTER (d.day >= c.day) >= 3
    AND min(d.usage) < max(d.usage)
),
best AS (SELECT * FROM cuts
  QUALIFY residual_share < min(residual_share) OVER (PARTITION BY device_id) + 1e-12)
SELECT * FROM best QUALIFY shift_day = min(shift_day) OVER (PARTITION BY device_id)
