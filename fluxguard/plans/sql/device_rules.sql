-- One rule row per registered device and metric of its model, with both coefficient sets.
WITH folded AS (
    SELECT model_id, metric_name,
           max(CASE WHEN threshold_type = 'lower' THEN {'a0': a0, 'a1': a1, 'a2': a2, 'a3': a3} END) AS lower,
           max(CASE WHEN threshold_type = 'upper' THEN {'a0': a0, 'a1': a1, 'a2': a2, 'a3': a3} END) AS upper
    FROM model_params
    WHERE threshold_type IN ('lower', 'upper')
    GROUP BY 1, 2
)
SELECT d.device_id, d.model_id, f.metric_name, d.environment_temp, d.usage_hours, d.install_date, f.lower, f.upper
FROM device_registry d JOIN folded f ON d.model_id = f.model_id
