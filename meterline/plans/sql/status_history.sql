WITH {{measurements}},
periods AS (
  SELECT device_id, status, min(event_time) AS valid_from, count(*) AS measurements
  FROM (SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY event_time)
                  - row_number() OVER (PARTITION BY device_id, status ORDER BY event_time) AS run
                  FROM measured)
  GROUP BY device_id, status, run
)
SELECT device_id, valid_from, lead(valid_from) OVER series AS valid_to, status,
       lag(status) OVER series AS previous_status,
       measurements, valid_to IS NULL AS is_current
FROM periods WINDOW series AS (PARTITION BY device_id ORDER BY valid_from)
