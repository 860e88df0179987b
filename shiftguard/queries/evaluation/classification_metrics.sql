-- uses: confusion_grid
SELECT model_name, fold, n, tp AS true_positives, fp AS false_positives, fn AS false_negatives, tn AS true_negatives,
       (tp + fn) / n AS positive_rate, (tp + tn) / n AS accuracy, precision_positive, recall_positive,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1_positive, fp / greatest(fp + tn, 1) AS false_positive_rate,
       fn / greatest(fn + tp, 1) AS false_negative_rate
FROM confusion_grid WHERE k = 20
