SELECT run_id, experiment_id,
       (row_number() OVER (PARTITION BY experiment_id ORDER BY started_at DESC, run_id))::INT AS place,
       model_family, threshold,
       if(isnan(metrics.val_pr_auc), NULL, metrics.val_pr_auc) AS val_pr_auc,
       if(isnan(metrics.val_roc_auc), NULL, metrics.val_roc_auc) AS val_roc_auc,
       if(isnan(metrics.val_recall), NULL, metrics.val_recall) AS val_recall,
       if(isnan(metrics.val_brier), NULL, metrics.val_brier) AS val_brier,
       if(isnan(metrics.latency_p99_ms), NULL, metrics.latency_p99_ms) AS latency_p99_ms,
       coalesce(lower(trim(calibration_status)) IN ('sigmoid', 'isotonic', 'platt', 'calibrated'), false)
           AS score_is_calibrated,
       if(score_is_calibrated, lower(trim(calibration_status)), NULL) AS calibration_method,
       CASE WHEN roundtrip_ok IS NOT TRUE THEN 'roundtrip' WHEN coalesce(val_recall, 0) < 0.40 THEN 'recall'
            WHEN coalesce(val_pr_auc, 0) < 0.15 THEN 'pr_auc' WHEN latency_p99_ms > 100 THEN 'latency' END AS rejection
FROM experiment_runs
