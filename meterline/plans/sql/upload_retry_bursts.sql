WITH marked AS (
  SELECT *, coalesce(epoch_us(received_at) - lag(epoch_us(received_at)) OVER sent > 60000000,
    true) AS starts
  FROM meter_uploads WHERE payload IS NOT NULL
  WINDOW sent AS (PARTITION BY payload ORDER BY received_at, record_id)
),
numbered AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY payload ORDER BY received_at,
  record_id) AS burst FROM marked)
SELECT max(record_id) FILTER (starts) AS first_record_id,
       make_timestamp(epoch_us(min(received_at))) AS started_at,
       make_timestamp(epoch_us(max(received_at))) AS ended_at, count(*) AS attempts,
       count(DISTINCT route) AS routes,
       strlen(payload) * (count(*) - 1) AS wasted_bytes
FROM numbered GROUP BY payload, burst HAVING count(*) > 1
