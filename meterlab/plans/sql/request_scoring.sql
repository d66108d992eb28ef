WITH shared AS (SELECT NULL::INTEGER AS shared_meter) FROM {{answered_requests}}
