SELECT * EXCLUDE (sequence_no, readable) FROM ({{decode_typed_records}})
