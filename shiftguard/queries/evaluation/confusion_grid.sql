-- uses: usable_predictions
-- Confusion counts at every threshold k/40.
SELECT model_name, fold, k, k / 40 AS threshold, count(*) AS n,
       count(*) FILTER (y_prob >= k / 40 AND y_true = 1) AS tp, count(*) FILTER (y_prob >= k / 40 AND y_true = 0) AS fp,
       count(*) FILTER (y_prob < k / 40 AND y_true = 1) AS fn, count(*) FILTER (y_prob < k / 40 AND y_true = 0) AS tn,
       tp / greatest(tp + fp, 1) AS precision_positive, tp / greatest(tp + fn, 1) AS recall_positive
FROM (SELECT *, unnest(range(2, 39)) AS k FROM usable_predictions)
GROUP BY model_name, fold, k
