WITH {{decoded_records}},
{{loadable_rows}}
SELECT * EXCLUDE (sequence_no, partition_key) FROM loadable
