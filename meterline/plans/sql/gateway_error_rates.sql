WITH {{normalized_uploads}},
counted AS (
  SELECT gateway_id, received_at::DATE AS day, site, count(*) AS uploads,
    count(*) FILTER (reason = 'malformed') AS malformed,
    count(*) FILTER (reason = 'not_object') AS not_object,
    count(*) FILTER (reason = 'bad_key') AS bad_key,
    count(*) FILTER (reason IS NULL AND route = 'relay' AND cloud_received_at IS NULL) AS relay_lost
  FROM checked LEFT JOIN gateways USING (gateway_id) GROUP BY ALL
)
SELECT *, (malformed + not_object + bad_key + relay_lost) / uploads AS error_rate,
       sum(malformed + not_object + bad_key + relay_lost) OVER site_day / sum(uploads) OVER site_day AS site_error_rate
FROM counted WINDOW site_day AS (PARTITION BY site, day)
