-- uses: confusion_grid
SELECT model_name, (k - 2)::INT AS grid_step, threshold, tp + fp AS n_flagged, precision_positive, recall_positive,
       5 * tp / greatest(5 * tp + 4 * fn + fp, 1) AS fbeta, precision_positive >= 0.2 AS feasible
FROM confusion_grid WHERE fold = 'val'
