-- The measurements of the history and the record stream together.
SELECT * FROM ({{timed_rows}}
  FROM (SELECT * FROM warehouse_readings UNION ALL BY NAME ({{warehouse_load}})))
{{winning_rows}}
