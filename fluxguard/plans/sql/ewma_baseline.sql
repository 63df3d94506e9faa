-- Exponentially weighted baseline (alpha 0.2) of each device metric's stored series,
-- stated as the recurrence itself, and each reading's deviation from the previous value.
WITH RECURSIVE ordered AS (
    SELECT device_id, metric_name, src_timestamp, metric_value,
           row_number() OVER (PARTITION BY device_id, metric_name ORDER BY src_timestamp) AS rn
    FROM stored_series
), walk AS (
    SELECT device_id, metric_name, src_timestamp, rn, metric_value AS ewma, CAST(NULL AS DOUBLE) AS deviation
    FROM ordered WHERE rn = 1
    UNION ALL
    SELECT o.device_id, o.metric_name, o.src_timestamp, o.rn,
           0.2 * o.metric_value + 0.8 * w.ewma AS ewma,
           o.metric_value - w.ewma AS deviation
    FROM walk w JOIN ordered o
      ON o.device_id = w.device_id AND o.metric_name = w.metric_name AND o.rn = w.rn + 1
)
SELECT device_id, metric_name, src_timestamp, ewma, deviation FROM walk
