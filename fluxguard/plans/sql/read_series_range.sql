-- One device's stored readings in [2025-06-03 00:00, 2025-06-05 12:00).
SELECT device_id, metric_name, metric_value, src_timestamp
FROM stored_series
WHERE device_id IN ('gw-hub-0001')
  AND src_timestamp >= TIMESTAMP '2025-06-03 00:00:00' AND src_timestamp < TIMESTAMP '2025-06-05 12:00:00'
