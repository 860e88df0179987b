-- uses: drift_train_test_summary, held_out_predictions as usable_predictions, ranking_metrics
WITH counted AS (
    SELECT count(*) FILTER (flagged AND y_true = 1) AS tp, count(*) FILTER (flagged AND y_true = 0) AS fp,
           count(*) FILTER (NOT flagged AND y_true = 1) AS fn, count(*) FILTER (NOT flagged AND y_true = 0) AS tn,
           model_name
    FROM usable_predictions GROUP BY model_name
)
SELECT model_version, threshold, n, tp AS true_positives, fp AS false_positives, fn AS false_negatives,
       tn AS true_negatives, tp / greatest(tp + fp, 1) AS precision_positive,
       tp / greatest(tp + fn, 1) AS recall_positive, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_positive,
       pr_auc, roc_auc, brier_score,
       (SELECT count(*)::INT FROM drift_train_test_summary WHERE drift_detected) AS n_drifted_features,
       (SELECT psi FROM population_stability WHERE feature = 'review_score') AS score_psi
FROM counted JOIN ranking_metrics USING (model_name) JOIN linear_models ON model_version = model_name
