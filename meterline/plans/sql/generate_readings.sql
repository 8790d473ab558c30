SELECT row_number() OVER (ORDER BY gateway_id, step, device_type DESC) - 1 AS record_id,
       sent_at AS received_at,
       'edge' AS route, payload, gateway_id, NULL::TIMESTAMP AS cloud_received_at
FROM ({{load_test_payloads}})
