-- Consecutive readings of a device metric more than 900 seconds apart.
SELECT device_id, metric_name, prev_ts AS gap_start, src_timestamp AS gap_end,
       (epoch_us(src_timestamp) - epoch_us(prev_ts)) / 1e6 AS gap_seconds
FROM (
    SELECT device_id, metric_name, src_timestamp,
           lag(src_timestamp) OVER (PARTITION BY device_id, metric_name ORDER BY src_timestamp) AS prev_ts
    FROM stored_series
)
WHERE prev_ts IS NOT NULL AND epoch_us(src_timestamp) - epoch_us(prev_ts) > 900000000
