WITH {{normalized_uploads}}
SELECT record_id, received_at, route, payload, coalesce({{json_kind}}, 'malformed') AS kind,
       CASE WHEN sent_type = 'OBJECT' THEN len(json_keys(doc))::INTEGER END AS key_count,
       reason IS NULL AS accepted
FROM (SELECT *, json_type(doc) AS sent_type FROM checked)
