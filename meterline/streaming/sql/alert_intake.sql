WITH bodies AS (SELECT * FROM alert_posts),
{{json_documents}}
SELECT post_id, make_timestamp(epoch_us(received_at)) AS received_at, payload, 'received' AS status
FROM documents WHERE doc IS NOT NULL
