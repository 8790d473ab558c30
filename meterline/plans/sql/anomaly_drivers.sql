SELECT device_type, unit, location, status, count(*) AS readings,
       count(*) FILTER (anomaly) AS anomalies,
       anomalies * (SELECT count(anomaly) FROM warehouse_readings)
         / (readings * (SELECT count(*) FROM warehouse_readings WHERE anomaly)) AS lift
FROM warehouse_readings WHERE anomaly IS NOT NULL
GROUP BY CUBE (device_type, unit, location, status)
HAVING grouping(device_type, unit, location, status) NOT IN (0, 15)
  AND bit_count(grouping(device_type, unit, location, status)) = 4 - list_count([device_type, unit,
    location, status])
  AND anomalies > 0 AND 100 * anomalies >= (SELECT count(*) FROM warehouse_readings WHERE anomaly)
    AND lift >= 2
