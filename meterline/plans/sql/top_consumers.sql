WITH {{measurements}},
weeks AS (
  SELECT location, unit, date_trunc('week', day)::DATE AS week_start, device_id,
         sum(reading)::BIGINT AS usage
  FROM used GROUP BY ALL
)
SELECT location, unit, week_start,
       (row_number() OVER (PARTITION BY location, unit, week_start ORDER BY usage DESC,
         device_id))::INTEGER AS rank,
       device_id, usage, usage / nullif(sum(usage) OVER (PARTITION BY location, unit, week_start),
         0) AS share
FROM weeks QUALIFY rank <= 10
