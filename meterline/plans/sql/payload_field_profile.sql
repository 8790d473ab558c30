WITH {{normalized_uploads}},
objects AS (SELECT * FROM documents WHERE json_type(doc) = 'OBJECT'),
members AS (SELECT *, unnest(json_keys(doc)) AS field, unnest(json_type(doc, '$.*')) AS sent_type
  FROM objects)
SELECT field, {{json_kind}} AS kind, count(*) AS uploads, count(DISTINCT gateway_id) AS gateways,
       min(received_at) AS first_seen, max(received_at) AS last_seen,
       count(*) / (SELECT count(*) FROM objects) AS share
FROM members GROUP BY field, kind
