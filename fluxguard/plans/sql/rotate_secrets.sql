-- Registry after secret resets: the latest valid reset of a registered device sets its secret.
WITH latest AS (
    SELECT device_id, arg_max(secret, (requested_at, request_id)) AS new_secret
    FROM device_requests
    WHERE action = 'reset_secret' AND device_id IS NOT NULL AND secret IS NOT NULL
    GROUP BY device_id
)
SELECT d.device_id, d.model_id, d.environment_temp, d.usage_hours, d.install_date,
       coalesce(l.new_secret, d.secret) AS secret
FROM device_registry d LEFT JOIN latest l USING (device_id)
