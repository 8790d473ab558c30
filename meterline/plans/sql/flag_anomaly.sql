WITH {{normalized_uploads}}
SELECT record_id, as_sent.anomaly AS sent_anomaly, normalized.anomaly
FROM normalized JOIN as_sent USING (record_id)
