WITH {{normalized_uploads}}
SELECT record_id, NOT json_exists(doc, '$.timestamp') AS defaulted, event_time FROM normalized
