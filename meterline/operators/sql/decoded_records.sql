-- Every row of the record stream with its typed fields as `decoded`, and without redeliveries as
-- `records`.
bodies AS (
  SELECT sequence_no, partition_key, make_timestamp(epoch_us(arrival_time)) AS arrival_time,
         try(decode(data)) AS payload
  FROM stream_records
),
{{json_documents}},
decoded AS (
  SELECT *,
    {{event_instant}} AS event_time,
    coalesce(event_time BETWEEN arrival_time - INTERVAL 7 DAY AND arrival_time + INTERVAL 1 HOUR,
      false) AS plausible
  FROM (SELECT *, {{typed_fields}}, coalesce(json_type(doc) = 'OBJECT', false) AS readable,
               doc ->> '$.timestamp' AS time_text
        FROM documents)
),
records AS (SELECT DISTINCT * FROM decoded)
