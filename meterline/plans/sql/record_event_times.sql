WITH {{decoded_records}}
SELECT sequence_no, event_time, plausible FROM decoded
