WITH {{normalized_uploads}}
SELECT record_id, received_at, route, coalesce({{json_kind}}, 'malformed') AS kind,
       json(doc)::VARCHAR AS document
FROM (SELECT *, json_type(doc) AS sent_type FROM checked)
