WITH {{electricity_used}},
usable_tariffs AS MATERIALIZED (
  SELECT * REPLACE (make_timestamp(epoch_us(valid_from)) AS valid_from) FROM tariffs
  WHERE band IS NOT NULL AND isfinite(price)
    AND from_hour BETWEEN 0 AND 23 AND to_hour BETWEEN 0 AND 24
    AND time_zone IN (SELECT name FROM pg_timezone_names())
),
offered AS (
  SELECT *, timezone(time_zone, timezone('UTC', event_time)) AS wall_clock
  FROM electricity JOIN usable_tariffs ON site = location AND valid_from <= event_time
),
in_force AS (
  SELECT device_id, event_time, wall_clock, tariff_id, band, price FROM offered
  WHERE if(to_hour > from_hour, hour(wall_clock) >= from_hour AND hour(wall_clock) < to_hour,
                                hour(wall_clock) >= from_hour OR hour(wall_clock) < to_hour)
  QUALIFY row_number() OVER (
    PARTITION BY device_id, event_time ORDER BY valid_from DESC, tariff_id DESC) = 1
)
SELECT device_id, location, coalesce(wall_clock, event_time)::DATE AS local_day, tariff_id, band,
       price, count(*) AS measurements, sum(kwh) AS kwh, sum(kwh * price) AS cents
FROM electricity LEFT JOIN in_force USING (device_id, event_time) GROUP BY ALL
