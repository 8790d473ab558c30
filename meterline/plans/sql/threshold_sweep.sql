SELECT unit, threshold, count(*) FILTER (reading > threshold) AS alerts,
       count(DISTINCT device_id) FILTER (reading > threshold) AS devices,
       alerts / count(*) AS alert_share,
       count(*) FILTER (reading > threshold
         AND status = 'fault') / nullif(count(*) FILTER (status = 'fault'), 0) AS fault_recall
FROM (SELECT *, unnest([100, 250, 500, 1000, 2000, 5000, 10000]) AS threshold
  FROM warehouse_readings WHERE reading IS NOT NULL)
GROUP BY unit, threshold
