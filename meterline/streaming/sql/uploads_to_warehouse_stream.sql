WITH {{normalized_uploads}},
fitting AS (
  WITH documents AS (SELECT record_id AS sequence_no, partition_key, {{normalized_json}} AS doc
    FROM normalized),
  {{loadable_rows}}
  SELECT sequence_no FROM loadable
)
SELECT c.received_at::DATE AS day, c.route, count(*) AS received, count(c.reason) AS rejected,
       count(*) FILTER (c.reason IS NULL AND c.published_at IS NULL) AS undelivered,
       count(n.record_id) AS published,
       count(*) FILTER (n.anomaly) AS anomalies, count(*) FILTER (n.reading > 1000) AS alerts,
       count(f.sequence_no) AS loaded, count(n.record_id) - count(f.sequence_no) AS unloadable
FROM checked c LEFT JOIN normalized n ON n.record_id = c.record_id AND n.published_at IS NOT NULL
LEFT JOIN fitting f ON f.sequence_no = n.record_id GROUP BY ALL
