WITH RECURSIVE {{gateway_ancestors}}
SELECT a.gateway_id,
  CASE WHEN bool_or(g.gateway_id IS NULL) THEN 'orphaned' WHEN bool_or(g.parent_id IS NULL)
    THEN 'connected' ELSE 'loop' END AS state,
  max(g.gateway_id) FILTER (g.parent_id IS NULL) AS root_id,
  CASE WHEN state = 'connected' THEN (count(*) - 1)::INTEGER END AS hops,
  CASE WHEN state = 'connected' THEN sum(coalesce(g.uplink_latency_ms, 0))::BIGINT END AS latency_ms
FROM above a LEFT JOIN gateways g ON g.gateway_id = a.ancestor_id GROUP BY a.gateway_id
