WITH {{measurements}},
{{registry_entries}},
wired AS MATERIALIZED (
  SELECT gateway_id, m.device_id, event_time, ingested_at
  FROM measured m ASOF JOIN entries e ON e.device_id = m.device_id AND e.valid_from <= m.event_time
),
outages AS (
  SELECT gateway_id, ingested_at AS silent_from,
         lead(ingested_at) OVER (PARTITION BY gateway_id ORDER BY ingested_at) AS silent_to
  FROM wired WHERE gateway_id IS NOT NULL QUALIFY silent_to > silent_from + INTERVAL 5 HOUR
)
SELECT gateway_id, silent_from, silent_to,
  count(DISTINCT device_id) FILTER (ingested_at BETWEEN silent_from - INTERVAL 24 HOUR
    AND silent_from) AS devices_before,
  count(*) FILTER (ingested_at >= silent_to AND event_time > silent_from
    AND event_time < silent_to - INTERVAL 1 HOUR) AS recovered
FROM outages JOIN wired USING (gateway_id) GROUP BY ALL
