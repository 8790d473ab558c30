SELECT *,
  CASE WHEN value IS NULL THEN 'not_numeric' WHEN isnan(value) THEN NULL
       WHEN value < 0 THEN 'negative' WHEN value > 1000 THEN 'too_high' END AS cause,
  cause IS NOT NULL AS anomaly
FROM ({{coerce_reading}})
