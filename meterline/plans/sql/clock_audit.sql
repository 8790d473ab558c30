WITH {{measurements}},
judged AS (
  SELECT *, CASE WHEN event_time IS NULL THEN 'unreadable'
                 WHEN event_time > ingested_at + INTERVAL 1 HOUR THEN 'ahead'
                 WHEN event_time < ingested_at - INTERVAL 7 DAY THEN 'behind' END AS fault
  FROM timed WHERE device_id <> 'unknown' AND ingested_at IS NOT NULL
)
SELECT device_id, count(*) AS readings, count(*) FILTER (fault = 'unreadable') AS unreadable,
       count(*) FILTER (fault = 'ahead') AS ahead, count(*) FILTER (fault = 'behind') AS behind,
       max(ingested_at) FILTER (fault IS NOT NULL) AS last_bad_at,
       last(fault ORDER BY ingested_at, fault NULLS FIRST) IS NOT NULL AS still_wrong
FROM judged GROUP BY device_id HAVING count(fault) > 0
