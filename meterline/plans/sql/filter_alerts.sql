SELECT * EXCLUDE (readable) FROM ({{decode_typed_records}}) WHERE reading > 1000
