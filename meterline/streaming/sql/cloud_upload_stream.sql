WITH {{normalized_uploads}}
SELECT c.record_id, if(c.reason IS NULL, 'ok', 'error') AS status, c.reason,
       n.record_id AS sequence, n.partition_key, n.anomaly
FROM checked c LEFT JOIN normalized n ON n.record_id = c.record_id WHERE c.route = 'cloud'
