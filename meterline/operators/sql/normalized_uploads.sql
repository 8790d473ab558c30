bodies AS (
  SELECT *, CASE WHEN route IN ('edge', 'cloud') THEN received_at
                 WHEN route = 'relay' THEN cloud_received_at END AS published_at
  FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at,
                          make_timestamp(epoch_us(cloud_received_at)) AS cloud_received_at)
        FROM meter_uploads)
),
{{normalized_bodies}}
