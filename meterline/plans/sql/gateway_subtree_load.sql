WITH RECURSIVE {{gateway_ancestors}},
sent AS (
  SELECT gateway_id, count(record_id) AS uploads, coalesce(sum(strlen(payload)), 0) AS bytes
  FROM gateways LEFT JOIN meter_uploads USING (gateway_id) GROUP BY gateway_id
)
SELECT ancestor_id AS gateway_id, count(*) AS gateways_behind,
       max(uploads) FILTER (sent.gateway_id = ancestor_id) AS own_uploads,
       sum(uploads)::BIGINT AS total_uploads, sum(bytes)::BIGINT AS total_bytes
FROM above JOIN sent USING (gateway_id) WHERE ancestor_id IN (SELECT gateway_id FROM gateways)
GROUP BY ancestor_id
