-- `bodies` with each payload as `doc` if it is strict JSON. DuckDB alone would let trailing commas
-- pass.
documents AS MATERIALIZED (
  SELECT *, CASE WHEN json_valid(payload)
                  AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '""', 'g'),
                    ',\s*[\]}]')
                 THEN payload END AS doc
  FROM bodies
)
