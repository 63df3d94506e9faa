-- Parameter table after the batch: the latest valid change per key replaces or inserts.
WITH valid AS (
    SELECT * FROM param_changes
    WHERE model_id IS NOT NULL AND metric_name IS NOT NULL AND threshold_type IN ('lower', 'upper')
      AND a0 IS NOT NULL AND a1 IS NOT NULL AND a2 IS NOT NULL AND a3 IS NOT NULL
), winners AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY model_id, metric_name, threshold_type
                                     ORDER BY changed_at DESC, change_id DESC) AS rn
        FROM valid
    ) WHERE rn = 1
)
SELECT model_id, metric_name, threshold_type, a0, a1, a2, a3, notes
FROM model_params p
WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.model_id = p.model_id AND w.metric_name = p.metric_name
                  AND w.threshold_type = p.threshold_type)
UNION ALL
SELECT model_id, metric_name, threshold_type, a0, a1, a2, a3, notes FROM winners
