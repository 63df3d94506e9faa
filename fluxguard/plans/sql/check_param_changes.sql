-- Constraint violations of each parameter change, as a sorted list of codes.
WITH dup AS (
    SELECT model_id, metric_name, threshold_type
    FROM param_changes
    WHERE model_id IS NOT NULL AND metric_name IS NOT NULL AND threshold_type IS NOT NULL
    GROUP BY 1, 2, 3
    HAVING count(*) > 1
)
SELECT c.change_id,
       list_sort(list_filter([
           CASE WHEN c.model_id IS NULL THEN 'null_model_id' END,
           CASE WHEN c.metric_name IS NULL THEN 'null_metric_name' END,
           CASE WHEN c.threshold_type IS NULL THEN 'null_threshold_type' END,
           CASE WHEN c.a0 IS NULL THEN 'null_a0' END,
           CASE WHEN c.a1 IS NULL THEN 'null_a1' END,
           CASE WHEN c.a2 IS NULL THEN 'null_a2' END,
           CASE WHEN c.a3 IS NULL THEN 'null_a3' END,
           CASE WHEN c.threshold_type IS NOT NULL AND c.threshold_type NOT IN ('lower', 'upper')
                THEN 'bad_threshold_type' END,
           CASE WHEN d.model_id IS NOT NULL THEN 'duplicate_key' END
       ], lambda x: x IS NOT NULL)) AS violations
FROM param_changes c
LEFT JOIN dup d USING (model_id, metric_name, threshold_type)
