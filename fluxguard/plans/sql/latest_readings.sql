-- Latest stored timestamp and value of every device metric.
SELECT device_id, metric_name, max(src_timestamp) AS last_timestamp,
       arg_max(metric_value, src_timestamp) AS last_value
FROM stored_series
GROUP BY 1, 2
