WITH {{decoded_records}},
fields AS (
  SELECT *, unnest(['timestamp', 'reading', 'battery', 'anomaly']) AS field,
         unnest(["timestamp" IS NULL, reading IS NULL, battery IS NULL, anomaly IS NULL]) AS is_null
  FROM records WHERE readable
),
sent AS (SELECT *, json_type(doc, '$.' || field) AS sent_type,
  is_null AND sent_type <> 'NULL' AS is_lost FROM fields)
SELECT field, coalesce({{json_kind}}, 'absent') AS kind, count(*) AS records,
       count(*) FILTER (is_lost) AS lost,
       count(DISTINCT partition_key) FILTER (is_lost) AS lost_keys,
       min(sequence_no) FILTER (is_lost) AS first_lost
FROM sent GROUP BY ALL
