WITH {{decoded_records}}
SELECT partition_key, event_time, reading, min(sequence_no) AS sequence_no
FROM decoded WHERE plausible AND partition_key <> 'unknown' GROUP BY ALL
