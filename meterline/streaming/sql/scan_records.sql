SELECT * REPLACE (make_timestamp(epoch_us(arrival_time)) AS arrival_time) FROM stream_records
