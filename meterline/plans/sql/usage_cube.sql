WITH {{measurements}}
SELECT base_unit, ['location_day', 'location', 'day',
  'total'][1 + grouping(location, day)] AS level, location, day,
       sum(reading * factor) AS amount, count(*) AS measurements,
       count(DISTINCT device_id) AS devices
FROM used JOIN unit_limits USING (unit) GROUP BY base_unit, CUBE (location, day)
