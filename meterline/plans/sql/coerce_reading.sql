WITH {{normalized_uploads}}
SELECT record_id, coalesce({{json_kind}}, 'absent') AS kind, {{numeric_value}} AS value
FROM (SELECT *, json_type(doc, '$.reading') AS sent_type FROM documents
  WHERE json_type(doc) = 'OBJECT')
