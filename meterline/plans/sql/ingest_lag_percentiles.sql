WITH {{measurements}},
lags AS (SELECT location, ingested_at::DATE AS day,
  (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay FROM timed),
ranked AS (
  SELECT *, 100 * count(*) OVER (PARTITION BY location,
    day ORDER BY delay) // count(*) OVER (PARTITION BY location, day) AS reached
  FROM lags WHERE delay IS NOT NULL
)
SELECT location, day, count(*) AS readings, count(*) FILTER (delay < 0) AS ahead,
       count(*) FILTER (delay > 3600) AS late,
       min(delay) FILTER (reached >= 50) AS p50_s, min(delay) FILTER (reached >= 95) AS p95_s,
       min(delay) FILTER (reached >= 99) AS p99_s
FROM ranked GROUP BY ALL
