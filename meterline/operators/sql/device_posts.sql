posts AS (
  WITH bodies AS (SELECT * FROM alert_posts),
  {{json_documents}}
  SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at,
         doc ->> '$.device_id' AS device_id
  FROM documents WHERE json_type(doc, '$.device_id') = 'VARCHAR'
)
