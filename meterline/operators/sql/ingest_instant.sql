CASE WHEN ingest_time >= 0 AND ingest_time < 253402300800
     THEN make_timestamp(replace(printf('%.6f', ingest_time), '.', '')::BIGINT) END
