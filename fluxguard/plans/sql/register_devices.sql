-- Registry after the registrations: complete, new, first per id in request order.
WITH regs AS (
    SELECT * FROM device_requests
    WHERE action = 'register' AND device_id IS NOT NULL AND model_id IS NOT NULL
      AND environment_temp IS NOT NULL AND usage_hours IS NOT NULL AND install_date IS NOT NULL
      AND secret IS NOT NULL
      AND device_id NOT IN (SELECT device_id FROM device_registry)
), firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY requested_at, request_id) AS rn FROM regs
    ) WHERE rn = 1
)
SELECT device_id, model_id, environment_temp, usage_hours, install_date, secret FROM device_registry
UNION ALL
SELECT device_id, model_id, environment_temp, usage_hours, install_date, secret FROM firsts
