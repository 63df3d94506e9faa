-- All limit coefficients with their notes.
SELECT model_id, metric_name, threshold_type, a0, a1, a2, a3, notes FROM model_params
