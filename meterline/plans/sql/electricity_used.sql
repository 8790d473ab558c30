-- The kWh that each measurement stands for.
{{measurements}},
{{registry_entries}},
converted AS (
  SELECT m.device_id, event_time, location, reading * factor AS amount, reading_mode,
         coalesce(low_limit, 0) * factor AS low, coalesce(high_limit, 1000) * factor AS high
  FROM (SELECT * FROM measured JOIN unit_limits USING (unit) WHERE base_unit = 'kWh') m
  ASOF LEFT JOIN entries e ON e.device_id = m.device_id AND e.valid_from <= m.event_time
),
totals AS (
  SELECT *, lag(amount) OVER (PARTITION BY device_id ORDER BY event_time) AS earlier
  FROM converted WHERE reading_mode = 'register' AND amount >= 0
),
electricity AS (
  SELECT device_id, event_time, location, kwh
  FROM (
    SELECT *, amount AS kwh FROM converted WHERE reading_mode IS DISTINCT FROM 'register'
    UNION ALL BY NAME
    SELECT *, if(amount < earlier, amount, amount - earlier) AS kwh FROM totals
  ) WHERE kwh BETWEEN low AND high
)
