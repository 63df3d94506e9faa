-- Registered devices without the secret.
SELECT device_id, model_id, environment_temp, usage_hours, install_date
FROM device_registry
