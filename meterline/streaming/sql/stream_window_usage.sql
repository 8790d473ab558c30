WITH {{decoded_records}}
SELECT date_trunc('hour', event_time) AS window_start, location, unit,
       count(*) FILTER (in_time) AS timely,
       count(*) FILTER (NOT in_time) AS late,
       sum(reading) FILTER (in_time AND reading BETWEEN 0 AND 1000) AS usage,
       count(*) FILTER (in_time AND reading > 1000) AS alerts
FROM (SELECT *, arrival_time <= event_time + INTERVAL 2 HOUR AS in_time FROM records
  WHERE plausible) GROUP BY ALL
