-- Per device, metric and UTC hour: row count; min, max and mean over non-NaN values.
SELECT device_id, metric_name, date_trunc('hour', src_timestamp) AS hour,
       count(*) AS readings,
       min(CASE WHEN NOT isnan(metric_value) THEN metric_value END) AS min_value,
       max(CASE WHEN NOT isnan(metric_value) THEN metric_value END) AS max_value,
       avg(CASE WHEN NOT isnan(metric_value) THEN metric_value END) AS mean_value
FROM stored_series
GROUP BY 1, 2, 3
