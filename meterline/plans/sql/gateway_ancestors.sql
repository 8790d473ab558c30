-- Every gateway paired with itself and with each id that its parents lead to.
above(gateway_id, ancestor_id) AS (
  SELECT gateway_id, gateway_id FROM gateways
  UNION
  SELECT a.gateway_id, g.parent_id FROM above a JOIN gateways g ON g.gateway_id = a.ancestor_id
  WHERE g.parent_id IS NOT NULL
)
