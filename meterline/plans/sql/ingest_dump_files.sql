WITH arrays AS (
  WITH bodies AS (SELECT *, '[' || content || ']' AS payload FROM reading_dumps
    WHERE layout = 'commas' AND content IS NOT NULL),
  {{json_documents}}
  SELECT * FROM documents
),
parts AS (
  SELECT file_id, saved_at, string_split(content, chr(10)) AS parts FROM reading_dumps
  WHERE layout = 'lines'
  UNION ALL SELECT file_id, saved_at, json_extract(doc, '$[*]')::VARCHAR[] FROM arrays
),
bodies AS (
  SELECT * FROM (SELECT file_id, make_timestamp(epoch_us(saved_at)) AS received_at,
                        generate_subscripts(parts, 1) AS position, unnest(parts) AS payload
                        FROM parts)
  WHERE regexp_matches(payload, '[^ \t\r]')
  UNION ALL SELECT file_id, NULL, 0, NULL FROM arrays WHERE doc IS NULL
),
{{normalized_bodies}}
SELECT file_id, position::INTEGER AS position, c.reason, n.device_id, n.reading, n.unit, n.anomaly,
       n.event_time
FROM checked c LEFT JOIN normalized n USING (file_id, position)
