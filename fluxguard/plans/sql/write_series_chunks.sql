-- Stored readings with the UTC hour chunk each belongs to.
SELECT device_id, metric_name, metric_value, src_timestamp, date_trunc('hour', src_timestamp) AS chunk
FROM stored_series
