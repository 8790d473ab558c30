WITH {{normalized_uploads}}
SELECT record_id, partition_key, if(route = 'edge', 'edge', 'cloud') AS producer, published_at,
       row_number() OVER sent AS position,
       coalesce(lag(route = 'edge') OVER sent <> (route = 'edge'), false) AS switched
FROM checked WHERE reason IS NULL AND published_at IS NOT NULL
WINDOW sent AS (PARTITION BY partition_key ORDER BY published_at, record_id)
