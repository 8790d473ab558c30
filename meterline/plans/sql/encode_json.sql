WITH {{normalized_uploads}}
SELECT record_id, {{normalized_json}} AS data
FROM (SELECT * REPLACE (received_at AS published_at) FROM normalized)
