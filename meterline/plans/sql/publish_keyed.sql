WITH {{normalized_uploads}}
SELECT record_id AS sequence_no, partition_key, published_at AS arrival_time,
       {{normalized_json}} AS data, route
FROM normalized WHERE published_at IS NOT NULL
