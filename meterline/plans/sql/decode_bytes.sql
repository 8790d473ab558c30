SELECT sequence_no, try(decode(data)) AS text FROM stream_records
