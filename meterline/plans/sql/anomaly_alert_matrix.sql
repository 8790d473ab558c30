WITH {{decoded_records}}
SELECT device_type, anomaly AS stored_anomaly,
       value IS NULL OR (NOT isnan(value) AND value NOT BETWEEN 0 AND 1000) AS rule_anomaly,
       coalesce(reading > 1000, false) AS alert, count(*) AS records,
       count(DISTINCT partition_key) AS devices
FROM (SELECT *, {{numeric_value}} AS value FROM records WHERE readable) GROUP BY ALL
