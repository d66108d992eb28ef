WITH shared AS (SELECT 0 AS shared_meter) FROM {{answered_requests}}
