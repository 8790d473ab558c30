WITH flags AS (
  SELECT device_type, unit, base_unit IS NOT NULL AS listed, coalesce(anomaly, false) AS old_flag,
         reading IS NULL OR reading < coalesce(low_limit, 0)
           OR reading > coalesce(high_limit, 1000) AS new_flag
  FROM warehouse_readings LEFT JOIN unit_limits USING (unit)
)
SELECT device_type, unit, listed, count(*) AS readings,
       count(*) FILTER (old_flag) AS flagged_before,
       count(*) FILTER (new_flag) AS flagged_after,
       count(*) FILTER (new_flag AND NOT old_flag) AS raised,
       count(*) FILTER (old_flag AND NOT new_flag) AS cleared
FROM flags GROUP BY ALL
