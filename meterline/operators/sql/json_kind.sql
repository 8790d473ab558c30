CASE WHEN sent_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
     WHEN sent_type = 'VARCHAR' THEN 'string'
     ELSE lower(sent_type) END
