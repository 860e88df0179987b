-- uses: experiment_run_listing
WITH pools AS (
    SELECT experiment_id, bool_or(eval_split = 'test' OR metrics.test_pr_auc IS NOT NULL) IS TRUE AS refused
    FROM experiment_runs GROUP BY ALL
),
eligible AS (
    SELECT listed.*, calibration_status,
           ['dummy', 'logreg', 'logreg_uncalibrated_weighted', 'logreg_unweighted', 'logreg_sigmoid',
            'logreg_isotonic', 'random_forest', 'boosted_trees'] AS families
    FROM experiment_run_listing listed JOIN experiment_runs USING (run_id)
    JOIN pools ON pools.experiment_id = listed.experiment_id
    WHERE rejection IS NULL AND NOT refused
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY experiment_id ORDER BY val_pr_auc DESC, simplicity,
                                 coalesce(val_brier, 1), coalesce(latency_p99_ms, 0), run_id) AS standing,
           max(val_pr_auc) OVER (PARTITION BY experiment_id) - val_pr_auc AS behind
    FROM (SELECT *, coalesce(list_position(families, model_family),
                             list_position([starts_with(model_family, f) FOR f IN families], true), 9) AS simplicity
          FROM eligible)
),
champions AS (
    SELECT * FROM ordered WHERE behind <= 0.005
    QUALIFY row_number() OVER (PARTITION BY experiment_id ORDER BY simplicity, standing) = 1
)
SELECT experiment_id,
       CASE WHEN refused THEN 'refused' WHEN run_id IS NULL THEN 'none_eligible' ELSE 'selected' END AS outcome,
       run_id, model_family, threshold,
       model_family || '-' || coalesce(calibration_status, 'none') || '-1.0.0' AS model_version,
       standing > 1 AS preferred_simpler
FROM pools LEFT JOIN champions USING (experiment_id)
