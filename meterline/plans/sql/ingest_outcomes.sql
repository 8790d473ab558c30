WITH {{normalized_uploads}}
SELECT record_id, if(reason IS NULL, 'ok', 'error') AS status, reason,
       if(reason IS NULL, record_id, NULL) AS sequence
FROM checked
