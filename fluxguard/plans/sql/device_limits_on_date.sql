-- Every device rule's bounds on 2025-06-08, with a flag for crossed bounds.
WITH folded AS (
    SELECT model_id, metric_name,
           max(CASE WHEN threshold_type = 'lower' THEN {'a0': a0, 'a1': a1, 'a2': a2, 'a3': a3} END) AS lo,
           max(CASE WHEN threshold_type = 'upper' THEN {'a0': a0, 'a1': a1, 'a2': a2, 'a3': a3} END) AS up
    FROM model_params
    WHERE threshold_type IN ('lower', 'upper')
    GROUP BY 1, 2
), rules AS (
    SELECT d.device_id, f.metric_name, d.environment_temp AS t, d.usage_hours AS u,
           CAST(DATE '2025-06-08' - CAST(d.install_date AS DATE) AS INTEGER) AS age_days, f.lo, f.up
    FROM device_registry d JOIN folded f ON d.model_id = f.model_id
), bounds AS (
    SELECT device_id, metric_name, age_days,
           CASE WHEN lo IS NOT NULL AND u > -1 THEN lo.a0 + lo.a1 * t + lo.a2 * ln(u + 1) + lo.a3 * age_days END AS lower,
           CASE WHEN up IS NOT NULL AND u >= 0 THEN up.a0 + up.a1 * t + up.a2 * sqrt(u) + up.a3 * age_days END AS upper
    FROM rules
)
SELECT device_id, metric_name, age_days,
       CASE WHEN NOT isnan(lower) THEN lower END AS lower,
       CASE WHEN NOT isnan(upper) THEN upper END AS upper,
       coalesce(lower > upper, false) AS crossed
FROM bounds
