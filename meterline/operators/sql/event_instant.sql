-- The instant that `time_text` names.
list_transform([
  CASE WHEN regexp_full_match(time_text, '\d+(\.\d+)?') THEN
         TRY_CAST(split_part(time_text, '.', 1) || rpad(split_part(time_text, '.', 2),
           CASE WHEN TRY_CAST(split_part(time_text, '.', 1) AS DOUBLE) >= 1e11 THEN 3 ELSE 6 END,
           '0') AS BIGINT)
       WHEN regexp_full_match(time_text,
              '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?') THEN
         epoch_us(TRY_CAST(left(time_text, 19) AS TIMESTAMP))
         + rpad(regexp_extract(time_text, '\.(\d+)', 1), 6, '0')::BIGINT
         - CASE WHEN time_text[-6] IN ('+', '-')
                THEN (time_text[-6] || '60000000')::BIGINT * (time_text[-5:-4]::BIGINT * 60 + time_text[-2:]::BIGINT)
                ELSE 0 END
  END], lambda us: make_timestamp(CASE WHEN us BETWEEN 0 AND 253402300799999999 THEN us END))[1]
