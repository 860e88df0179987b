-- uses: confusion_grid
SELECT model_name, fold, threshold, k = 21 AS is_selected, n, 1000 * (tp + fp) / n AS reviews_per_1000,
       1000 * tp / n AS true_positives_per_1000, 1000 * fp / n AS false_positives_per_1000,
       1000 * fn / n AS missed_positives_per_1000, 1000 * tn / n AS true_negatives_per_1000,
       precision_positive, recall_positive
FROM confusion_grid WHERE k IN (16, 21, 28)
