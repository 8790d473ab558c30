WITH {{measurements}},
{{registry_entries}},
slots AS (
  SELECT DISTINCT device_id, period_s, event_time::DATE AS day,
         (epoch_us(event_time) - epoch_us(event_time::DATE)) // (period_s::BIGINT * 1000000) AS slot
  FROM measured JOIN latest USING (device_id) WHERE period_s > 0
),
ingests AS (SELECT min(ingested_at)::DATE AS opened, max(ingested_at)::DATE AS closed FROM timed),
marks AS (
  SELECT device_id, day FROM slots
  UNION ALL
  SELECT device_id, greatest(valid_from::DATE, opened) AS day FROM entries, ingests
  WHERE day <= closed
),
days AS (
  SELECT device_id, ceil(86400 / period_s)::BIGINT AS planned,
         unnest(generate_series(min(day)::TIMESTAMP, max(greatest(day, closed))::TIMESTAMP,
           INTERVAL 1 DAY))::DATE AS day
  FROM marks JOIN latest USING (device_id), ingests WHERE period_s > 0 GROUP BY device_id, period_s
)
SELECT device_id, day, planned, count(slot) AS filled, count(slot) / planned AS completeness
FROM days LEFT JOIN slots USING (device_id, day) GROUP BY device_id, day, planned
