-- Per device and UTC day: readings, distinct metrics, first and last reading.
SELECT device_id, CAST(src_timestamp AS DATE) AS day, count(*) AS readings,
       count(DISTINCT metric_name) AS metrics, min(src_timestamp) AS first_reading,
       max(src_timestamp) AS last_reading
FROM stored_series
GROUP BY 1, 2
