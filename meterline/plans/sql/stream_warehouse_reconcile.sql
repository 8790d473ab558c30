WITH sides AS (
  SELECT *, 'stream' AS side FROM ({{warehouse_load}})
  UNION ALL BY NAME SELECT *, 'warehouse' AS side FROM warehouse_readings
),
items AS (
  SELECT device_id, {{ingest_instant}} AS ingested_at,
    list(DISTINCT content ORDER BY content) FILTER (side = 'stream') AS streamed,
    list(DISTINCT content ORDER BY content) FILTER (side = 'warehouse') AS held
  FROM (SELECT *, json_array(reading, unit, battery, status, "timestamp")::VARCHAR AS content
    FROM sides) GROUP BY ALL
)
SELECT date_trunc('hour', ingested_at) AS hour, count(*) FILTER (streamed = held) AS matching,
       count(*) FILTER (streamed <> held) AS differing,
       count(*) FILTER (held IS NULL) AS stream_only,
       count(*) FILTER (streamed IS NULL) AS warehouse_only
FROM items GROUP BY ALL
