CASE WHEN json_type(doc, '$.reading') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
  THEN TRY_CAST(doc ->> '$.reading' AS DOUBLE)
     WHEN json_type(doc, '$.reading') = 'BOOLEAN' THEN ((doc ->> '$.reading') = 'true')::DOUBLE
     WHEN regexp_full_match(doc ->> '$.reading',
            '(?i)\s*[+-]?(nan|inf|infinity|(\d(_?\d)*\.?|(\d(_?\d)*)?\.\d(_?\d)*)(e[+-]?\d(_?\d)*)?)\s*')
     THEN TRY_CAST(regexp_replace(doc ->> '$.reading', '[\s_]', '', 'g') AS DOUBLE) END
